"""Exactly-once ingestion of shop export files into typed tables, on arrival or by path."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.joins import union_by_name, sums
from tallyhouse.reports.shop.audits import is_complete
from tallyhouse.session import run_together
from tallyhouse.sources import delimited
from tallyhouse.sources.delimited import Dialect
from tallyhouse.sources.schemas import LONG, SHOP_SCHEMAS, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.storage import files
from tallyhouse.storage.scratch import TemporaryFolder, cached, materialize_in
from tallyhouse.storage.table import Appender, CompactingWriter, StoredTable
from tallyhouse.streaming.job import StreamJob, read_file_stream

AUDIT_SCHEMA = schema_of(
    source_file=TEXT, target=TEXT, row_count=LONG, complete_rows=LONG
)
ARRIVALS_SCHEMA = schema_of(source_file=TEXT, name=TEXT, length=LONG)
CLAIMS_SCHEMA = schema_of(
    source_file=TEXT, target=TEXT, length=LONG, dialect=TEXT, line_ending=TEXT
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# A load's input is cached while its tables are written, so split backlogs into bounded batches.
BYTES_PER_CORE = 512 * 1024 * 1024
FILES_PER_LOAD = 10_000

# Every load scans the claims table, so compact it whenever this many segments share a level.
MERGE_FACTOR = 8


class UnknownTable(ValueError):
    """Raised when a load targets an unknown shop table."""


class ExportTables:
    """The nine typed tables under ``folder``, plus an ``audit`` table with one row per loaded file.

    A load claims its files, writes the target tables, then writes the audit, all at the same step.
    Each file is claimed only once, and an interrupted load is completed before the next begins.
    Each row records its ``source_file``. The default line endings are LF, CR and CRLF.

    Only one load may run at a time. Each lists the claims table's commit log; the other tables'
    logs are listed again only if another job has loaded files in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dialect: Dialect = "raw",
        line_ending: str | None = None,
    ):
        delimited.validate_dialect(dialect)
        self.spark, self.folder = spark, folder
        self._reading = (dialect, line_ending)
        self._claims = CompactingWriter(
            StoredTable(spark, f"{folder}/load_claims", CLAIMS_SCHEMA)
        )
        self._writers: dict[str, Appender] = {}
        self.audit = StoredTable(spark, f"{folder}/load_audit", AUDIT_SCHEMA)
        lineage_field = StructField("source_file", TEXT)
        self.tables = {
            name: StoredTable(
                spark, f"{folder}/{name}", StructType([*schema, lineage_field])
            )
            for name, schema in SHOP_SCHEMAS.items()
        }

    def load_file(self, path: str, table: str) -> None:
        """Append a file to ``table`` regardless of its file name, skipping it if already loaded."""
        _validate_table_names(table)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"no file at {path}")
        pattern = files.escape_glob(files.qualify_path(self.spark, path))
        listing_df = self.spark.read.format("binaryFile").load(
            pattern, recursiveFileLookup=True
        )
        files_df = listing_df.groupBy(delimited.source_file()).agg(*sums("length"))
        self.load(files_df.withColumn("target", F.lit(table)))

    def load(self, files_df: DataFrame) -> None:
        """Load the unclaimed files in ``files_df`` (``source_file``, ``target``, ``length``).

        Files that no longer exist are not claimed, so they cannot block later loads.
        """
        if (live_segments := self._claims.table.live_segments()) != self._claims.live:
            self._claims.live, self._writers = live_segments, {}
        self._complete_claimed_load()
        max_bytes = BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        while True:
            claims_df = self._claims.table.read(self._claims.live)
            unclaimed_df = files_df.join(claims_df, "source_file", "left_anti")
            pending = (
                unclaimed_df.select(CLAIMS_SCHEMA.names[:3])
                .orderBy("source_file")
                .take(FILES_PER_LOAD + 1)
            )
            cumulative_bytes = accumulate(
                file.length for file in pending[:FILES_PER_LOAD]
            )
            batch_size = max(1, sum(total <= max_bytes for total in cumulative_bytes))
            claims = [
                Row(*CLAIMS_SCHEMA.names)(*file, *self._reading)
                for file in pending[:batch_size]
                if files.exists(self.spark, unquote(file.source_file))
            ]
            if claims:
                self._load_claims(claims, self._claim(claims))
            if len(pending) <= batch_size:
                return
            files_df = files_df.filter(
                F.col("source_file") >= pending[batch_size].source_file
            )

    def start_from(self, rows: Mapping[str, DataFrame]) -> None:
        """Seed the tables with typed rows that have no source file. Must be the first load."""
        _validate_table_names(*rows)
        if self._claims.next_step() > 0:
            raise FileExistsError(f"{self.folder} has been loaded into already")
        null_source = F.lit(None).cast("string")
        table_dfs = {
            name: df.withColumn("source_file", null_source) for name, df in rows.items()
        }
        self._store(table_dfs, create_literal_df(self.spark, [], CLAIMS_SCHEMA), step=0)
        self._claim([])

    def not_loaded(self, files_df: DataFrame) -> DataFrame:
        """Return the files that were never loaded or whose ``length`` has changed since loading."""
        return files_df.join(
            self._claims.table.read(), ["source_file", "length"], "left_anti"
        )

    def _writer(self, table: StoredTable) -> Appender:
        if table.path not in self._writers:
            self._writers[table.path] = Appender(table)
        return self._writers[table.path]

    def _claim(self, claims: Sequence[Row]) -> int:
        step = self._claims.next_step()
        self._claims.condense_in_tiers(
            MERGE_FACTOR, lambda rows: rows.hint("rebalance")
        )
        self._claims.append(
            create_literal_df(self.spark, claims, CLAIMS_SCHEMA).coalesce(1), step
        )
        return step

    def _complete_claimed_load(self) -> None:
        step = self._writer(self.audit).next_step
        next_claim_step = self._claims.next_step()
        if next_claim_step > step:
            self._load_claims(self._claims.table.read_step(step).collect(), step)
        elif next_claim_step == 0 and any(
            table.next_step() for table in self.tables.values()
        ):
            raise RuntimeError(
                f"the first rows of {self.folder} are incomplete; give them again"
            )

    def _load_claims(self, claims: Sequence[Row], step: int) -> None:
        paths = [files.escape_glob(unquote(claim.source_file)) for claim in claims]
        text_df = self.spark.read.text(
            paths, lineSep=claims[0].line_ending, recursiveFileLookup=True
        )
        scan_df = delimited.with_scan_order(delimited.with_split_metadata(text_df))
        targets_df = create_literal_df(self.spark, claims, CLAIMS_SCHEMA).select(
            "source_file", "target"
        )
        with cached(scan_df), TemporaryFolder(self.spark, "splits") as temp_dir:
            splits_df = delimited.describe_splits(scan_df).join(
                targets_df, "source_file"
            )
            lines_df = delimited.add_line_numbers(
                scan_df, materialize_in(splits_df, temp_dir)
            )
            table_dfs = {
                target: delimited.parse_lines(
                    lines_df.filter(F.col("target") == target),
                    SHOP_SCHEMAS[target],
                    claims[0].dialect,
                    keep=["source_file"],
                    file_column="source_file",
                )
                for target in {claim.target for claim in claims}
            }
            self._store(table_dfs, targets_df, step)

    def _store(
        self, table_dfs: Mapping[str, DataFrame], claims_df: DataFrame, step: int
    ) -> None:
        """Write the target tables, then the audit. A retry skips tables already committed."""
        appends = [
            partial(self._append, target, df, step) for target, df in table_dfs.items()
        ]
        zero_counts_df = claims_df.selectExpr(
            "source_file", "target", "0 AS row_count", "0 AS complete_rows"
        )
        counts_df = union_by_name([zero_counts_df, *run_together(self.spark, appends)])
        per_file = counts_df.groupBy("source_file", "target")
        self._writer(self.audit).append(
            per_file.agg(*sums("row_count", "complete_rows")), step
        )

    def _append(self, target: str, rows: DataFrame, step: int) -> DataFrame:
        """Append to ``target`` and return per-row counts to aggregate into the audit table."""
        committed_df = self._writer(self.tables[target]).store(rows, step)
        return committed_df.selectExpr(
            "source_file",
            f"'{target}' AS target",
            "1 AS row_count",
            f"int({is_complete(SHOP_SCHEMAS[target].names)}) AS complete_rows",
        )


class ExportLoad(StreamJob):
    """Records every file that arrives in ``landing_dir`` and loads those that match a table.

    Files are routed by the first path component under the landing directory: ``customers.csv``,
    ``customers/...`` or ``target=customers/...``. ``aliases`` maps other names to tables. Unmatched
    files stay in the arrivals table and are loaded by the first run with a matching alias.
    """

    def __init__(
        self,
        tables: ExportTables,
        landing_dir: str,
        aliases: Mapping[str, str] | None = None,
    ):
        super().__init__(tables.spark, tables.folder)
        self.tables = tables
        self.landing = files.qualify_path(self.spark, landing_dir)
        self.aliases = dict(aliases or {})
        _validate_table_names(*self.aliases.values())
        self._arrivals = _arrivals(tables)

    def watch(self) -> DataFrame:
        """Return this job's input: a file stream over the landing directory."""
        return read_file_stream(
            self.spark,
            self.landing,
            StructType.fromDDL(BINARY_FILE_SCHEMA),
            "binaryFile",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        depth = len(re.split("/+", self.landing.rstrip("/")))
        name = F.regexp_extract(
            "path", rf"^(?:[^/]+/+){{{depth}}}(?:target=)?([^/.]*)", 1
        )
        return stream_df.select(delimited.source_file(), name.alias("name"), "length")

    def next_step(self) -> int:
        return self._arrivals.next_step()

    def on_start(self) -> None:
        """Backfill previously recorded files that now match a table."""
        if self.next_step() > 0:
            self._load(self._arrivals.read())

    def store(self, batch_df: DataFrame, step: int) -> None:
        self._load(self._recorder.store(batch_df, step))

    @cached_property
    def _recorder(self) -> Appender:
        return Appender(self._arrivals)

    def _load(self, arrivals: DataFrame) -> None:
        files_df = _sum_file_lengths(arrivals).withColumnRenamed("name", "target")
        if self.aliases:
            files_df = files_df.replace(self.aliases, subset="target")
        self.tables.load(files_df.filter(F.col("target").isin(*SHOP_SCHEMAS)))


def unmatched_files(tables: ExportTables) -> DataFrame:
    """Return ``source_file``, ``length`` and ``name`` for landed files that were not loaded."""
    return tables.not_loaded(_sum_file_lengths(_arrivals(tables).read()))


def _arrivals(tables: ExportTables) -> StoredTable:
    return StoredTable(tables.spark, f"{tables.folder}/load_arrivals", ARRIVALS_SCHEMA)


def _sum_file_lengths(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("source_file", "name").agg(*sums("length"))


def _validate_table_names(*names: str) -> None:
    if unknown := sorted(set(names) - set(SHOP_SCHEMAS)):
        raise UnknownTable(f"no such shop table: {', '.join(unknown)}")
