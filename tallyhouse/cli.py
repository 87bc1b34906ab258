"""The command line: one subcommand for each job that is run by hand or by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.jobs import register
from tallyhouse.jobs.event_table import EVENT_LAYOUT
from tallyhouse.jobs.term_totals import write_term_totals
from tallyhouse.jobs.warehouse import ShopWarehouse, refresh_shop
from tallyhouse.operators import words
from tallyhouse.plans.registry import all_plans
from tallyhouse.reports import table_files
from tallyhouse.reports.cohorts import Selection, cohorts_by_region
from tallyhouse.reports.shop.marts import MARTS, preview_mart
from tallyhouse.session import build_session
from tallyhouse.sources import event_log, generators, text
from tallyhouse.sources.delimited import read_delimited
from tallyhouse.sources.footers import read_footers
from tallyhouse.sources.schemas import EVENT_FEED_SCHEMA, EVENTS_SCHEMA, SHOP_SCHEMAS
from tallyhouse.storage.catalog import publish_view
from tallyhouse.storage.layout import Layout, build_parquet_options
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming import job as streaming
from tallyhouse.streaming.export_load import UnknownTable
from tallyhouse.streaming.ingest import BufferedIngest, DirectIngest, FlushLimits

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# Mistakes in what was asked for, which need a message rather than a traceback.
USAGE_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    UnknownTable,
    argparse.ArgumentError,
    streaming.CheckpointMismatch,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        for name, plan in sorted(all_plans().items()):
            print(f"{name:34}{inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        options.command(build_session(options.cores, dict(options.conf)), options)
    except USAGE_ERRORS as problem:
        parser.exit(1, f"{parser.prog}: {problem}\n")


def _run(spark: SparkSession, options: Options) -> None:
    """Run a ready-made plan on a folder of input tables."""
    result = all_plans()[options.plan](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_rows(result, options)


def _shop(spark: SparkSession, options: Options) -> None:
    """Load new export files into the shop database, audit it and publish the marts."""
    warehouse = refresh_shop(
        spark,
        options.input,
        options.database,
        options.location,
        dialect=options.dialect,
        aliases=dict(options.alias),
    )
    _show_rows(warehouse.row_counts(), options)
    if not (unmatched := warehouse.unmatched_files()).isEmpty():
        print("files that match no table")
        _show_rows(unmatched, options)
    if options.preview:
        marts = {
            name: preview_mart(spark, name, database=options.database) for name in MARTS
        }
        for name, preview in (warehouse.previews() | marts).items():
            print(name)
            _show_rows(preview, options)


def _load_file(spark: SparkSession, options: Options) -> None:
    """Append one export file to one table of the shop database, unless it was loaded before."""
    warehouse = ShopWarehouse(spark, options.database, options.location)
    warehouse.load_file(options.file, options.table, options.dialect)
    _show_rows(warehouse.row_counts(), options)


def _peek(spark: SparkSession, options: Options) -> None:
    """Show the rows that an export file would add to a shop table, without loading it."""
    schema = SHOP_SCHEMAS[options.table]
    _show_rows(read_delimited(spark, options.file, schema, options.dialect), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement over stored tables, including the rows that wait in a buffer."""
    for name, path in options.table:
        publish_view(BufferedIngest.open(spark, path).read(), name)
    for name, path in options.flushed:
        publish_view(BufferedIngest.open(spark, path).target.read(), name)
    _show_rows(spark.sql(options.statement), options)


def _word_count(spark: SparkSession, options: Options) -> None:
    """Count the words of text files into tab-separated files."""
    counts = words.count_words(text.read_lines(spark, options.input), "line")
    text.write_counts(counts, options.output, options.replace)


def _term_total(spark: SparkSession, options: Options) -> None:
    """Total the stored counts of the words that contain a term, into a one-line file."""
    _show_rows(
        write_term_totals(spark, options.counts, {options.term: options.output}),
        options,
    )


def _search(spark: SparkSession, options: Options) -> None:
    """Write the lines of text files that contain a term in any case."""
    lines = words.matching_lines(
        text.read_lines(spark, options.input), "line", options.term
    )
    text.write_lines(lines, options.output, options.replace)


def _generate(spark: SparkSession, options: Options) -> None:
    """Store a sorted table of reproducible random events or persons."""
    numbered = generators.generate_row_numbers(spark, options.rows)
    now = utc_now()
    if options.kind == "events":
        rows = generators.generate_events(numbered, options.seed, now).select(
            EVENTS_SCHEMA.names
        )
        StoredTable.of(rows, options.table, EVENT_LAYOUT)
    else:
        persons = generators.generate_persons(numbered, options.seed, now)
        rows = register.with_load_time(persons, now)
        StoredTable.of(rows, options.table, register.LAYOUTS[register.BY_BIRTH_TABLE])


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stream landing files of events into sorted tables: directly, buffered, or both at once."""

    def table(path: str) -> StoredTable:
        return StoredTable(spark, path, EVENT_FEED_SCHEMA, EVENT_LAYOUT)

    jobs: list[DirectIngest | BufferedIngest] = []
    if options.direct:
        jobs.append(DirectIngest(table(options.direct)))
    if options.buffered:
        limits = FlushLimits(
            *(getattr(options, limit.name) for limit in fields(FlushLimits))
        )
        jobs.append(BufferedIngest(table(options.buffered), limits))
    if not jobs:
        raise argparse.ArgumentError(
            None, "name a --direct table, a --buffered table or both"
        )
    stream = streaming.read_file_stream(
        spark, options.landing, EVENT_FEED_SCHEMA, maxFilesPerTrigger=options.max_files
    )
    streaming.run(jobs, stream, interval=options.interval)
    _show_rows(
        table_files.summarize_writes({job.folder: job.target for job in jobs}), options
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge a stored table's files into one sorted run, in the layout that the table records."""
    table = StoredTable.open(spark, options.table)
    table = replace(table, layout=_apply_layout_overrides(table.layout, options))
    table.compact(options.files, options.from_step)
    _show_rows(table_files.count_files_by_state({options.table: table}), options)


def _copy(spark: SparkSession, options: Options) -> None:
    """Copy a stored table under another sort key or encoding."""
    table = StoredTable.open(spark, options.table)
    table.copy_to(options.target, _apply_layout_overrides(table.layout, options))


def _inspect(spark: SparkSession, options: Options) -> None:
    """Report the files, sizes and column sizes of stored tables."""
    tables = {path: StoredTable.open(spark, path) for path in options.tables}
    footers = read_footers(tables)
    _show_rows(table_files.count_files_by_state(tables), options)
    _show_rows(table_files.table_sizes(footers), options)
    _show_rows(
        table_files.column_sizes(footers).orderBy("column_name", "table_name"), options
    )


def _obsolete(spark: SparkSession, options: Options) -> None:
    """Print the paths that a stored table no longer needs, for a retention job to remove."""
    table = StoredTable.open(spark, options.table)
    for path in (
        table.paths(table.superseded_segments()) + BufferedIngest(table).flushed_paths()
    ):
        print(path)


def _cohorts(spark: SparkSession, options: Options) -> None:
    """Count young men and women by region in a stored register."""
    selection = Selection(options.regions, options.born, options.married)
    persons = StoredTable.open(spark, options.table).read()
    _show_rows(
        cohorts_by_region(persons, selection, options.as_of).orderBy("region"), options
    )


def _benchmark(spark: SparkSession, options: Options) -> None:
    """Time the standing cohort queries on stored copies of the register."""
    tables = {path: StoredTable.open(spark, path) for path in options.tables}
    timings = register.benchmark_layouts(spark, tables, runs=options.runs)
    _show_rows(timings.orderBy("query_name", "layout"), options)


def _query_log(spark: SparkSession, options: Options) -> None:
    """Turn a folder of Spark event logs into a Parquet query log."""
    event_log.read_query_log(spark, options.event_logs).write.parquet(options.output)


def _show_rows(rows: DataFrame, options: Options) -> None:
    rows.show(options.show, truncate=False)


def _apply_layout_overrides(layout: Layout, options: Options) -> Layout:
    if options.sort_by:
        layout = replace(layout, sort_keys=tuple(options.sort_by))
    if options.codec or options.delta:
        codec = options.codec or layout.options.get("compression", "snappy")
        encoding = build_parquet_options(codec, options.zstd_level, options.delta)
        layout = replace(layout, options={**layout.options, **encoding})
    return layout


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--cores", type=int, help="run on this many local threads")
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting; may be repeated",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every commit and flush"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print of each result"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made plans.").set_defaults(
        command=None
    )

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(path)
        return sub

    sub = add(_run)
    sub.add_argument("plan", choices=sorted(all_plans()), metavar="plan")
    sub.add_argument("data", help="folder with one <table>.parquet per input table")
    sub.add_argument("--output", help="write the result to this new Parquet folder")

    load_file = add(_load_file, "file", "database")
    peek = add(_peek, "file")
    shop = add(_shop, "input", "database")
    for sub in (load_file, peek):
        sub.add_argument("table", choices=sorted(SHOP_SCHEMAS), metavar="table")
    for sub in (load_file, shop):
        sub.add_argument(
            "--location", help="folder of the database, if it has to be created"
        )
    for sub in (load_file, peek, shop):
        sub.add_argument("--dialect", choices=["raw", "quoted"], default="raw")
    shop.add_argument(
        "--alias", nargs=2, action="append", default=[], metavar=("NAME", "TABLE")
    )
    shop.add_argument(
        "--preview", action="store_true", help="print the first rows of everything"
    )

    sub = add(_sql, "statement")
    named_path = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PATH"),
    }
    sub.add_argument("--table", **named_path)
    sub.add_argument("--flushed", **named_path, help="a table without its waiting rows")

    for sub in (
        add(_word_count, "input", "output"),
        add(_search, "input", "term", "output"),
    ):
        sub.add_argument(
            "--replace", action="store_true", help="do not refuse an existing output"
        )
    add(_term_total, "counts", "term", "output")

    sub = add(_generate)
    sub.add_argument("kind", choices=["events", "persons"])
    sub.add_argument("table")
    sub.add_argument("--rows", type=int, required=True)
    sub.add_argument("--seed", type=int, default=42)

    sub = add(_ingest, "landing")
    sub.add_argument("--direct", metavar="TABLE")
    sub.add_argument("--buffered", metavar="TABLE")
    sub.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 seconds'"
    )
    sub.add_argument(
        "--max-files", type=int, default=1000, help="landing files per micro-batch"
    )
    for limit in fields(FlushLimits):
        sub.add_argument(
            f"--{limit.name.replace('_', '-')}", type=float, default=limit.default
        )

    compact = add(_compact, "table")
    copy = add(_copy, "table", "target")
    compact.add_argument(
        "--files", type=int, help="files to write; by default chosen by size"
    )
    compact.add_argument(
        "--from-step", type=int, default=0, help="leave earlier writes alone"
    )
    for sub in (compact, copy):
        sub.add_argument("--sort-by", nargs="+", metavar="COLUMN")
        sub.add_argument("--codec", choices=["snappy", "zstd", "lz4_raw", "gzip"])
        sub.add_argument("--zstd-level", type=int, default=3)
        sub.add_argument("--delta", nargs="+", default=[], metavar="COLUMN")

    add(_inspect).add_argument("tables", nargs="+")
    add(_obsolete, "table")

    sub = add(_cohorts, "table")
    sub.add_argument("--regions", nargs="+", required=True)
    sub.add_argument("--born", nargs=2, type=date.fromisoformat, metavar=("FROM", "TO"))
    sub.add_argument("--married", action="store_true")
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="date of the ages; by default today"
    )

    sub = add(_benchmark)
    sub.add_argument("tables", nargs="+")
    sub.add_argument("--runs", type=int, default=5)

    add(_query_log, "event_logs", "output")
    return parser
