"""Helpers for building small test DataFrames. Columns omitted from a row default to null."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.tables import create_literal_df

MARCH_START = datetime(2025, 3, 1)


def frame(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[table_name]
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def order(order_id: str, purchased_at: datetime = MARCH_START, **overrides) -> dict:
    defaults = {
        "customer_id": "c",
        "order_status": "delivered",
        "order_purchase_timestamp": purchased_at,
    }
    return {"order_id": order_id, **defaults, **overrides}


def item(order_id: str, price: str = "10", freight: str = "1", **overrides) -> dict:
    amounts = {"price": Decimal(price), "freight_value": Decimal(freight)}
    defaults = {"order_item_id": 1, "product_id": "p", "seller_id": "s"}
    return {"order_id": order_id, **amounts, **defaults, **overrides}


def make_csv_line_rows(target: str, *lines: str, file_id: int = 1) -> list[dict]:
    """Build the ``csv_lines`` rows for a file with a header followed by the given lines."""
    return [
        {"file_id": file_id, "target": target, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(("header", *lines), start=1)
    ]
