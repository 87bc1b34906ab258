"""DataFrame API for the five shop marts.

The source tables have no key constraints, and the marts follow SQL join semantics: null keys never
match, duplicate rows fan out, and strings are compared without normalization. A group is reported
only if it is strictly above the mart's ``threshold``; ranks, shares and running totals are computed
after that filter. Marts are evaluated lazily. See ``mart_sql.py`` for the SQL.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.shop import mart_sql


def monthly_sales(
    orders: DataFrame, items: DataFrame, threshold: int = 10
) -> DataFrame:
    """Return delivered revenue, its share and running total, and freight by purchase month.

    Revenue includes freight. ``total_orders`` counts order items rather than distinct orders, so
    ``avg_order_value`` is a mean per item; ``sales.order_value_by_month`` gives it per order.
    """
    return _run_sql(
        mart_sql.monthly_sales(threshold), shop_orders=orders, order_items=items
    )


def state_ranking(
    orders: DataFrame, customers: DataFrame, items: DataFrame, threshold: int = 50
) -> DataFrame:
    """Rank customer states by delivered revenue and by distinct buyers.

    ``total_orders`` counts distinct orders, but ``avg_order_value`` is a mean per item.
    """
    statement = mart_sql.state_ranking(threshold)
    return _run_sql(
        statement, shop_orders=orders, customers=customers, order_items=items
    )


def seller_performance(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return volume, rank and market share per seller address for delivered and shipped orders.

    Sales exclude freight. ``threshold`` applies to a seller's distinct order count.
    """
    statement = mart_sql.seller_performance(threshold)
    return _run_sql(statement, sellers=sellers, order_items=items, shop_orders=orders)


def delivery_times(
    orders: DataFrame,
    customers: DataFrame,
    threshold: int = 10,
    correct_sign: bool = False,
) -> DataFrame:
    """Return delivery times and delays by purchase month and customer state.

    By default, ``avg_delivery_delay_days`` keeps the mart's legacy sign: estimated minus actual
    delivery date. It is positive when orders arrive *early*, and ``delivery_status`` is then
    ``Delayed``. Pass ``correct_sign=True`` so that a positive delay and ``Delayed`` mean late.
    """
    statement = mart_sql.delivery_times(threshold, correct_sign)
    return _run_sql(statement, shop_orders=orders, customers=customers)


def category_performance(
    products: DataFrame,
    translations: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    orders: DataFrame,
    threshold: int = 10,
    unreviewed_first: bool = False,
) -> DataFrame:
    """Rank product categories by delivered revenue and by average review score.

    Reviews join to items on the order, so both fan out: two reviews double an order's revenue,
    and each review is weighted by the order's item count. ``satisfaction.scores_by_category``
    counts each order once. English category names are used where available. Categories without a
    score rank last, unless ``unreviewed_first`` is set.
    """
    return _run_sql(
        mart_sql.category_performance(threshold, unreviewed_first),
        products=products,
        product_category_translation=translations,
        order_items=items,
        order_reviews=reviews,
        shop_orders=orders,
    )


def _run_sql(statement: str, **tables: DataFrame) -> DataFrame:
    return tables["shop_orders"].sparkSession.sql(statement, **tables)


@dataclass(frozen=True)
class Mart:
    """A mart's query, its input tables and the SQL expressions that summarize each row."""

    statement: Callable[[], str]
    inputs: tuple[str, ...]
    label: str
    order_count: str
    measure: str
    period: str | None = None

    def over(self, load_table: Callable[[str], DataFrame]) -> DataFrame:
        """Build the mart, loading each input table by name with ``load_table``."""
        return _run_sql(
            self.statement(), **{name: load_table(name) for name in self.inputs}
        )


MARTS = {
    "sales_monthly_analysis": Mart(
        mart_sql.monthly_sales,
        inputs=("shop_orders", "order_items"),
        label="year_month",
        order_count="total_orders",
        measure="total_revenue",
        period="year_month",
    ),
    "state_sales_ranking": Mart(
        mart_sql.state_ranking,
        inputs=("shop_orders", "customers", "order_items"),
        label="state",
        order_count="total_orders",
        measure="total_revenue",
    ),
    "seller_performance_analysis": Mart(
        mart_sql.seller_performance,
        inputs=("sellers", "order_items", "shop_orders"),
        label="seller_id",
        order_count="orders_handled",
        measure="total_sales_value",
    ),
    "delivery_performance": Mart(
        mart_sql.delivery_times,
        inputs=("shop_orders", "customers"),
        label="concat_ws(' ', purchase_month, customer_state)",
        order_count="total_orders",
        measure="delay_percentage",
        period="purchase_month",
    ),
    "product_category_analysis": Mart(
        mart_sql.category_performance,
        inputs=(
            "products",
            "product_category_translation",
            "order_items",
            "order_reviews",
            "shop_orders",
        ),
        label="category_name",
        order_count="total_orders",
        measure="category_revenue",
    ),
}


def digest(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one schema: ``mart``, ``label``, ``order_count`` and ``measure``."""
    return union_by_name(
        mart_df.selectExpr(
            f"'{name}' AS mart",
            f"{MARTS[name].label} AS label",
            f"{MARTS[name].order_count} AS order_count",
            f"{MARTS[name].measure} AS measure",
        )
        for name, mart_df in marts.items()
    )


def preview_mart(
    spark: SparkSession, name: str, top: int = 10, database: str | None = None
) -> DataFrame:
    """Return the first ``top`` rows of a published mart, by period and then descending measure.

    The mart is read from ``database`` if given, otherwise from the session view of the same name.
    """
    mart = MARTS[name]
    mart_df = spark.sql(
        f"SELECT *, {mart.label} AS label, {mart.measure} AS measure FROM IDENTIFIER(:mart)",
        args={"mart": f"{database}.{name}" if database else name},
    )
    sort_order = [F.desc("measure"), F.asc_nulls_last("label")]
    if mart.period:
        sort_order.insert(0, F.asc(mart.period))
    position = F.row_number().over(Window.orderBy(sort_order))
    return (
        mart_df.orderBy(sort_order)
        .limit(top)
        .select(
            F.lit(name).alias("mart"), position.alias("position"), "label", "measure"
        )
    )
