"""Data-quality checks to run on loaded tables before using the marts built from them."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.exact import to_money
from tallyhouse.operators.joins import union_by_name, sums
from tallyhouse.reports.shop.facts import filter_not_null
from tallyhouse.sources.schemas import INT, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df


class Relation(NamedTuple):
    """A foreign key relation: each ``child`` row should match one ``parent`` row on ``key``."""

    child: str
    parent: str
    key: str


SHOP_RELATIONS = (
    Relation("order_items", "shop_orders", "order_id"),
    Relation("order_payments", "shop_orders", "order_id"),
    Relation("order_reviews", "shop_orders", "order_id"),
    Relation("order_items", "products", "product_id"),
    Relation("order_items", "sellers", "seller_id"),
    Relation("shop_orders", "customers", "customer_id"),
    Relation("products", "product_category_translation", "product_category_name"),
)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` and ``complete_rows`` (rows without nulls) for each table."""
    completeness_flags = union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", f"{is_complete(df.columns)} AS is_complete"
        )
        for name, df in tables.items()
    )
    table_names = create_literal_df(
        completeness_flags.sparkSession, zip(tables), schema_of(table_name=TEXT)
    )
    grouped = union_by_name([table_names, completeness_flags]).groupBy("table_name")
    return grouped.agg(
        F.expr("count(is_complete) AS row_count"),
        F.expr("count_if(is_complete) AS complete_rows"),
    )


def is_complete(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks that all ``columns`` are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def audit_join_keys(
    tables: Mapping[str, DataFrame], relations: Iterable[Relation] = SHOP_RELATIONS
) -> DataFrame:
    """Count the child rows that a join would drop, keep or duplicate for each relation.

    Join cardinality is derived from per-key counts on both sides, without joining the tables.
    """
    indexed_relations = list(enumerate(relations))
    join_keys = union_by_name(
        tables[name].selectExpr(
            f"{index} AS relation", f"{key} AS key", f"{is_child} AS is_child"
        )
        for index, (child, parent, key) in indexed_relations
        for name, is_child in ((child, True), (parent, False))
    )
    key_counts = join_keys.groupBy("relation", "key").agg(
        F.expr("count_if(is_child) AS children"),
        F.expr("if(key IS NULL, NULL, count_if(NOT is_child)) AS parents"),
    )
    join_stats = key_counts.groupBy("relation").agg(
        F.expr("sum(children) AS child_rows"),
        F.expr("sum(children) FILTER (WHERE key IS NULL) AS null_key_rows"),
        F.expr("sum(children) FILTER (WHERE parents = 0) AS orphan_rows"),
        F.expr("sum(children) FILTER (WHERE parents = 1) AS single_match_rows"),
        F.expr("sum(children) FILTER (WHERE parents > 1) AS multi_match_rows"),
        F.expr("sum(children * parents) AS joined_rows"),
    )
    table_names = create_literal_df(
        join_keys.sparkSession,
        [(index, child, parent) for index, (child, parent, _) in indexed_relations],
        schema_of(relation=INT, child_table=TEXT, parent_table=TEXT),
    )
    return table_names.join(join_stats, "relation", "left").drop("relation").fillna(0)


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payment and item totals differ, with the mismatch type in ``finding``.

    Null amounts count as 0. Rows are not deduplicated, so duplicate loads can be detected.
    """
    item_amounts = items.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS items_total"
    )
    payment_amounts = payments.selectExpr(
        "order_id", "coalesce(payment_value, 0) AS paid_total"
    )
    totals = (
        filter_not_null(union_by_name([item_amounts, payment_amounts]), "order_id")
        .groupBy("order_id")
        .agg(*sums("items_total", "paid_total"))
    )
    difference = to_money("coalesce(paid_total, 0) - coalesce(items_total, 0)")
    mismatch_type = (
        F.when(F.isnull("items_total"), "no_items")
        .when(F.isnull("paid_total"), "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return totals.filter("items_total IS DISTINCT FROM paid_total").select(
        "order_id",
        to_money("items_total").alias("items_total"),
        to_money("paid_total").alias("paid_total"),
        difference.alias("difference"),
        mismatch_type.alias("finding"),
    )
