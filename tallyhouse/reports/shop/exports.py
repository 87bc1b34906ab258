"""Parsing, profiling and validation of shop exports.

An export is a DataFrame of lines with the columns ``target`` (destination table), ``line_no``,
``line_text`` and ``file_id`` (increasing in arrival order). Lines for other targets are ignored.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.fields import is_invalid_field_sql, parse_field_sql
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, union_by_name
from tallyhouse.sources.delimited import (
    Dialect,
    parse_quoted_records,
    parse_raw_records,
    cast_fields,
    parse_lines,
)
from tallyhouse.sources.schemas import DOUBLE, INT, SHOP_SCHEMAS, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df

Schemas = Mapping[str, StructType]


def parse_shop_table(
    lines: DataFrame, target: str, dialect: Dialect = "raw", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one shop table into typed rows. Invalid values become null; no record is dropped."""
    target_lines = lines.filter(F.col("target") == target)
    return parse_lines(target_lines, SHOP_SCHEMAS[target], dialect, keep=keep)


def compare_dialects(lines: DataFrame, schemas: Schemas = SHOP_SCHEMAS) -> DataFrame:
    """Count total and malformed records per table, with and without quote handling.

    A record is malformed if its field count differs from its table's column count.
    """
    target_lines = lines.filter(F.col("target").isin(*schemas))
    quoted_records = parse_quoted_records(
        target_lines.withColumn("file", F.struct("target", "file_id")), "file"
    )
    records = union_by_name(
        [
            parse_raw_records(target_lines).selectExpr(
                "target", "'raw' AS dialect", "fields"
            ),
            quoted_records.selectExpr("file.target", "'quoted' AS dialect", "fields"),
        ]
    )
    return records.groupBy(F.col("target").alias("table_name"), "dialect").agg(
        F.expr("count(*) AS records"),
        F.expr(
            f"count_if(size(fields) != {build_case_by_target(schemas, len)}) AS misshapen_records"
        ),
    )


def profile_columns(lines: DataFrame, schemas: Schemas = SHOP_SCHEMAS) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values for every column of every table.

    All tables are profiled in one scan. Each field is parsed and normalized to a canonical string
    so that equal numbers count once, and values are pre-aggregated before the shuffle.
    """
    column_metadata = create_literal_df(
        lines.sparkSession,
        [
            (target, position, column.name, column.dataType.simpleString())
            for target, schema in schemas.items()
            for position, column in enumerate(schema)
        ],
        schema_of(target=TEXT, position=INT, column_name=TEXT, type_name=TEXT),
    )
    data_types = dict.fromkeys(
        column.dataType for schema in schemas.values() for column in schema
    )
    when_clauses = " ".join(
        f"WHEN '{data_type.simpleString()}' THEN {_canonical_string_sql('field', data_type)}"
        for data_type in data_types
    )
    # The column metadata is safe to broadcast because it does not grow with the data.
    values = (
        parse_raw_records(lines)
        .join(F.broadcast(column_metadata), "target")
        .selectExpr(
            "target",
            "position",
            "get(fields, position) AS field",
            f"CASE type_name {when_clauses} END AS value",
        )
    )
    column_stats = (
        deduplicate_with_counts(values, "target", "position", "value")
        .groupBy("target", "position")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(copies) FILTER (WHERE value = '') AS empty_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    profile = column_metadata.join(column_stats, ["target", "position"], "left").drop(
        "position", "type_name"
    )
    return profile.withColumnRenamed("target", "table_name").fillna(0)


def _canonical_string_sql(field: str, data_type: DataType) -> str:
    value_sql = parse_field_sql(field, data_type)
    # Adding zero normalizes -0.0 to 0.0.
    return (
        f"string({value_sql} + 0D)" if data_type == DOUBLE else f"string({value_sql})"
    )


def validate_lines(lines: DataFrame, schemas: Schemas = SHOP_SCHEMAS) -> DataFrame:
    """Validate data lines in the raw dialect, adding the first rejection ``reason``, if any.

    The reasons are ``blank`` (empty line), ``field_count`` (too few or too many fields) and
    ``bad_value`` (type mismatch, with the first invalid column named in ``bad_column``).
    """
    validated_lines = parse_raw_records(
        lines.filter(F.col("target").isin(*schemas))
    ).selectExpr(
        "*",
        f"{build_case_by_target(schemas, _first_invalid_column_sql)} AS bad_column",
        f"""CASE
            WHEN line_text = '' THEN 'blank'
            WHEN size(fields) != {build_case_by_target(schemas, len)} THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END AS reason""",
    )
    return validated_lines.selectExpr(
        *lines.columns,
        "reason",
        "if(reason = 'bad_value', bad_column, NULL) AS bad_column",
    )


def parse_valid_rows(validated_lines: DataFrame, target: str) -> DataFrame:
    """Parse the lines of one table that passed :func:`validate_lines` into typed rows."""
    return parse_shop_table(validated_lines.filter("reason IS NULL"), target)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`."""
    return validated_lines.filter("reason IS NOT NULL")


def build_case_by_target(
    schemas: Schemas, build_expr: Callable[[StructType], object]
) -> str:
    """Build a SQL ``CASE`` on ``target``, with a ``build_expr(schema)`` branch for each table."""
    when_clauses = (
        f"WHEN '{target}' THEN {build_expr(schema)}"
        for target, schema in schemas.items()
    )
    return f"CASE target {' '.join(when_clauses)} END"


def _first_invalid_column_sql(schema: StructType) -> str:
    when_clauses = " ".join(
        f"WHEN {is_invalid_field_sql(f'get(fields, {position})', column.dataType)} THEN '{column.name}'"
        for position, column in enumerate(schema)
        if column.dataType != TEXT
    )
    return f"CASE {when_clauses} END" if when_clauses else "string(NULL)"


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Compute the mean latitude and longitude of each zip prefix, ignoring invalid coordinates."""
    valid_points = points.filter(
        "geolocation_zip_code_prefix != '' "
        "AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"
    )
    return valid_points.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix")
    ).agg(
        F.expr("count(*) AS point_count"),
        F.expr("avg(geolocation_lat) AS mean_lat"),
        F.expr("avg(geolocation_lng) AS mean_lng"),
    )


def get_latest_changes(lines: DataFrame, target: str, key: str) -> DataFrame:
    """Return the latest typed row in the export for each key of the target table.

    Lines with a missing key or the wrong number of fields are ignored.
    """
    schema = SHOP_SCHEMAS[target]
    records = parse_raw_records(lines.filter(F.col("target") == target))
    well_formed = records.filter(F.size("fields") == len(schema))
    changes = cast_fields(well_formed, schema, keep=["file_id", "line_no"]).filter(
        F.col(key) != ""
    )
    latest_record = F.max_by(F.struct(*schema.names), F.struct("file_id", "line_no"))
    return changes.groupBy(key).agg(latest_record.alias("last")).select("last.*")


def upsert_changes(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace all existing rows for each changed key with its new row, and insert new keys.

    ``row_source`` marks each row as ``kept``, ``updated`` or ``inserted``. When the changes
    are small enough for Spark to broadcast, the existing table is not shuffled.
    """
    unchanged = skew_join(
        existing.select(changes.columns), changes.select(key), key, "left_anti"
    )
    matched_keys = skew_join(
        existing.select(key), changes.select(key), key, "left_semi"
    )
    updated_keys = matched_keys.distinct().withColumn("row_source", F.lit("updated"))
    upserts = changes.join(updated_keys, key, "left").fillna({"row_source": "inserted"})
    return unchanged.withColumn("row_source", F.lit("kept")).unionByName(upserts)
