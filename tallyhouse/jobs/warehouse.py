"""End-to-end shop warehouse pipeline: export files, typed tables, load audit and marts."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.shop import audits
from tallyhouse.reports.shop.marts import MARTS
from tallyhouse.session import run_together
from tallyhouse.sources.delimited import Dialect
from tallyhouse.sources.schemas import SHOP_SCHEMAS
from tallyhouse.storage import catalog
from tallyhouse.storage.table import RowCountMismatchError
from tallyhouse.streaming.export_load import ExportLoad, ExportTables, unmatched_files
from tallyhouse.streaming.job import run

log = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"


class ShopWarehouse:
    """A catalog database with the nine shop tables and five marts, created if it does not exist.

    All state is stored in the database directory, so the next load restores the catalog entries
    even if the catalog does not persist across sessions.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        catalog.create_database(spark, database, location)
        self.folder = catalog.get_database_location(spark, database)

    def load(
        self,
        input_dir: str,
        dialect: Dialect = "raw",
        aliases: Mapping[str, str] | None = None,
        line_ending: str | None = None,
    ) -> None:
        """Append files that have not been loaded yet; see :class:`ExportLoad`."""
        tables = ExportTables(self.spark, self.folder, dialect, line_ending)
        job = ExportLoad(tables, input_dir, aliases)
        run([job], job.watch())
        self._register(tables)

    def load_file(
        self,
        path: str,
        table_name: str,
        dialect: Dialect = "raw",
        line_ending: str | None = None,
    ) -> None:
        """Append a file to a table, unless this method or :meth:`load` has already loaded it."""
        tables = ExportTables(self.spark, self.folder, dialect, line_ending)
        tables.load_file(path, table_name)
        self._register(tables)

    def start_from(self, rows: Mapping[str, DataFrame]) -> None:
        """Bootstrap an empty warehouse from typed DataFrames. Later loads append to the tables."""
        tables = ExportTables(self.spark, self.folder)
        tables.start_from(rows)
        self._register(tables)

    def unmatched_files(self) -> DataFrame:
        """Return landing files that match no table, each with the ``name`` that needs an alias."""
        return unmatched_files(ExportTables(self.spark, self.folder))

    def table(self, name: str) -> DataFrame:
        """Read a shop table (declared columns only), a mart or the load audit table."""
        df = self.spark.table(f"{self.database}.{name}")
        return df.select(SHOP_SCHEMAS[name].names) if name in SHOP_SCHEMAS else df

    def previews(self, rows: int = 5) -> dict[str, DataFrame]:
        """Return up to ``rows`` arbitrary rows from each shop table."""
        return {name: self.table(name).limit(rows) for name in SHOP_SCHEMAS}

    def row_counts(self) -> DataFrame:
        """Return the total and complete row counts for each shop table."""
        return audits.row_counts({name: self.table(name) for name in SHOP_SCHEMAS})

    def verify(self) -> dict[str, int]:
        """Reconcile each table's row count with the load audit and return the counts."""
        audit_df = self.table(AUDIT_TABLE).groupBy("target").sum("row_count")
        counts_df = self.row_counts().select("table_name", "row_count")
        expected, actual = map(
            dict, run_together(self.spark, [audit_df.collect, counts_df.collect])
        )
        if actual != dict.fromkeys(actual, 0) | expected:
            raise RowCountMismatchError(
                f"the tables hold {actual}, but their files added {expected}"
            )
        return actual

    def publish_marts(self) -> None:
        """Create the five marts as database views, which automatically reflect later loads."""
        run_together(self.spark, [partial(self._publish_mart, name) for name in MARTS])

    def _publish_mart(self, name: str) -> None:
        mart = MARTS[name]
        inputs = {table: f"{self.database}.{table}" for table in mart.inputs}
        catalog.create_or_replace_view(
            self.spark, f"{self.database}.{name}", mart.statement(), **inputs
        )

    def _register(self, tables: ExportTables) -> None:
        registrations = [
            partial(
                catalog.register_appends, table, f"{self.database}.{name}", "load_no"
            )
            for name, table in {**tables.tables, AUDIT_TABLE: tables.audit}.items()
        ]
        run_together(self.spark, registrations)


def refresh_shop(
    spark: SparkSession,
    input_dir: str,
    database: str,
    location: str | None = None,
    **load_options,
) -> ShopWarehouse:
    """Load new export files, audit the tables and publish the marts. Safe to rerun."""
    warehouse = ShopWarehouse(spark, database, location)
    warehouse.load(input_dir, **load_options)
    row_counts = warehouse.verify()
    log.info("rows in %s: %s", database, row_counts)
    if unmatched_count := warehouse.unmatched_files().count():
        log.warning(
            "%d landed files match no table, and wait for an alias", unmatched_count
        )
    warehouse.publish_marts()
    return warehouse
