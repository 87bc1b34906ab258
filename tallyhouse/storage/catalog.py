"""Manage databases and tables in the Spark catalog so that they can be queried by name in SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage import files
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.scratch import scratch_folder, unique_name
from tallyhouse.storage.table import Segment, StoredTable

SORT_KEYS_PROPERTY = "tallyhouse.sort_keys"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or in the session's warehouse."""
    location_clause = f"LOCATION {_quote_location(spark, location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def get_database_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a database."""
    return dict(spark.sql(f"DESCRIBE DATABASE {_quote_identifier(name)}").collect())[
        "Location"
    ]


def create_scratch_database(spark: SparkSession) -> str:
    """Create a new, empty database in the scratch directory and return its name."""
    name = unique_name("scratch")
    create_database(spark, name, scratch_folder(spark, "database"))
    return name


def create_sorted_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    sort_keys: Sequence[str],
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Create a Parquet table and its database if missing. :func:`insert` applies the sort keys.

    ``defaults`` maps column names to the SQL expressions used when an insert omits them.
    """
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({_columns_ddl(schema, defaults or {})}) "
        f"USING parquet TBLPROPERTIES ('{SORT_KEYS_PROPERTY}' = {_quote_literal(','.join(sort_keys))})"
    )


def insert(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> None:
    """Append rows to a table as one sorted run, matching columns by position, not by name.

    ``columns`` lists the target columns and defaults to all of them. Values are cast to the
    table's types, and omitted columns get their default values.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    columns = list(columns or schema.names)
    if len(df.columns) != len(columns):
        raise ValueError(
            f"{name} expects {len(columns)} columns, but got {len(df.columns)}"
        )
    typed_df = df.toDF(*columns).select(
        [F.col(column).cast(schema[column].dataType) for column in columns]
    )
    layout = Layout(tuple(key for key in _get_sort_keys(spark, name) if key in columns))
    spark.sql(
        f"INSERT INTO {_quote_identifier(name)} BY NAME SELECT * FROM {{rows}}",
        rows=layout.sort_as_one_run(typed_df),
    )


def register_appends(table: StoredTable, name: str, step_column: str) -> None:
    """Register an append-only stored table in the catalog, with one partition per step.

    Subsequent calls add partitions for new steps and recreate the catalog entry if it is missing.
    """
    spark = table.spark
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({_columns_ddl(table.schema, {})}) "
        f"USING parquet PARTITIONED BY ({_quote_identifier(step_column)} bigint) "
        f"LOCATION {_quote_location(spark, table.path)}"
    )
    register_segments(table, table.live_segments(), name, step_column)


def register_segments(
    table: StoredTable, segments: Sequence[Segment], name: str, step_column: str
) -> None:
    """Add segments as partitions of a catalog table created by :func:`register_appends`."""
    partition_specs = " ".join(
        f"PARTITION ({_quote_identifier(step_column)} = {segment.first}) "
        f"LOCATION {_quote_location(table.spark, table.folder(segment))}"
        for segment in segments
    )
    if partition_specs:
        table.spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} ADD IF NOT EXISTS {partition_specs}"
        )


def create_or_replace_view(
    spark: SparkSession, name: str, template: str, **tables: str
) -> None:
    """Create or replace a persistent catalog view, whose query runs on every read.

    ``tables`` maps each ``{placeholder}`` in the SQL template to a catalog table name.
    """
    query = template.format(
        **{key: _quote_identifier(table) for key, table in tables.items()}
    )
    # CREATE OR REPLACE drops the old view first, whereas ALTER keeps it available to readers.
    command = (
        "ALTER" if spark.catalog.tableExists(_quote_identifier(name)) else "CREATE"
    )
    spark.sql(f"{command} VIEW {_quote_identifier(name)} AS {query}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _get_sort_keys(spark: SparkSession, name: str) -> list[str]:
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect()
    )
    return properties.get(SORT_KEYS_PROPERTY, "").split(",")


def _columns_ddl(schema: StructType, defaults: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
        + (f" DEFAULT {defaults[column.name]}" if column.name in defaults else "")
        for column in schema
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_location(spark: SparkSession, path: str) -> str:
    return _quote_literal(files.qualify_path(spark, path))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
