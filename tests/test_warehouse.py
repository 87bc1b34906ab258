"""Tests for idempotency and failure recovery when loading and merging exports."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.exports import (
    load_with_quarantine,
    merge_export,
    upsert_export,
    write_export_files,
)
from tallyhouse.jobs.warehouse import AUDIT_TABLE, ShopWarehouse, refresh_shop
from tallyhouse.reports.shop import exports
from tallyhouse.sources.event_log import read_query_log, recording
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.scratch import unique_name
from tallyhouse.storage.table import RowCountMismatchError, StoredTable
from tallyhouse.streaming import export_load, monthly_totals
from tallyhouse.streaming.monthly_totals import MonthlyTotals
from tests.support.checks import assert_same_rows, collect_tuples
from tests.support.rows import make_csv_line_rows, item, order, table


@pytest.fixture
def inbox(tmp_path):
    """Provide a landing directory with a table name in its path and a helper to write files."""

    class Inbox:
        path = str(tmp_path / "customers" / "in box")

        def land(self, name: str, *lines: str) -> None:
            file_path = tmp_path / self.path / name
            file_path.parent.mkdir(parents=True, exist_ok=True)
            file_path.write_text("\n".join(["header", *lines]) + "\n")

    return Inbox()


@pytest.fixture
def warehouse(spark, tmp_path) -> ShopWarehouse:
    return ShopWarehouse(spark, unique_name("shop"), str(tmp_path / "the shop"))


def get_nonempty_row_counts(warehouse: ShopWarehouse) -> dict[str, int]:
    return {
        name: row_count for name, row_count in warehouse.verify().items() if row_count
    }


def test_load_deduplicates_files_by_path_not_content(spark, inbox, warehouse):
    inbox.land("sellers.csv", *["s1,01001,Vale,KQ"] * 6)
    inbox.land("notes/readme.txt", "not a table")
    warehouse.load(inbox.path)
    warehouse.load(inbox.path)
    assert get_nonempty_row_counts(warehouse) == {"sellers": 6}

    inbox.land("sellers/again.csv", *["s1,01001,Vale,KQ"] * 6)
    warehouse.load(inbox.path)
    assert get_nonempty_row_counts(warehouse) == {"sellers": 12}
    assert (
        collect_tuples(warehouse.previews()["sellers"])
        == [("s1", "01001", "Vale", "KQ")] * 5
    )

    reopened_warehouse = ShopWarehouse(spark, unique_name("shop"), warehouse.folder)
    reopened_warehouse.load(inbox.path)
    assert get_nonempty_row_counts(reopened_warehouse) == {"sellers": 12}


def test_retry_completes_partially_failed_load(inbox, warehouse, monkeypatch):
    inbox.land("sellers.csv", "s1")
    inbox.land("products.csv", "p1", "p2")
    original_write_step = StoredTable._write_step

    def fail_on_products(stored_table, df, step):
        if stored_table.path.endswith("products"):
            raise OSError("disk full")
        return original_write_step(stored_table, df, step)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(StoredTable, "_write_step", fail_on_products)
        warehouse.load(inbox.path)
    warehouse.load(inbox.path)
    assert get_nonempty_row_counts(warehouse) == {"sellers": 1, "products": 2}


def test_incremental_loads_list_only_claims_and_detect_other_loaders(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(export_load, "MERGE_FACTOR", 2)
    loader_a, loader_b = (
        export_load.ExportTables(spark, f"{inbox.path} tables") for _ in range(2)
    )
    original_segments = StoredTable.segments
    listed_tables = []

    def load_sellers(loader, *seller_ids):
        for seller_id in seller_ids:
            inbox.land(seller_id, seller_id)
            loader.load_file(f"{inbox.path}/{seller_id}", "sellers")

    def spy_on_segments(stored_table):
        listed_tables.append(Path(stored_table.path).name)
        return original_segments(stored_table)

    load_sellers(loader_a, "a")
    monkeypatch.setattr(StoredTable, "segments", spy_on_segments)
    load_sellers(loader_a, "b", "c")
    assert listed_tables == ["load_claims"] * 2

    load_sellers(loader_b, "d")
    load_sellers(loader_a, "a", "d", "e")
    assert sorted(
        row.seller_id for row in loader_a.tables["sellers"].read().collect()
    ) == [*"abcde"]
    assert loader_a.audit.read().count() == 5
    assert (
        len(StoredTable.open(spark, f"{loader_a.folder}/load_claims").live_segments())
        == 2
    )


def test_load_supports_quoted_dialect_and_table_aliases(inbox, warehouse):
    inbox.land("merchants_2025.csv", 's1,01001,"Vale,', 'Sul",KQ')
    warehouse.load(inbox.path, dialect="quoted", aliases={"merchants_2025": "sellers"})
    assert collect_tuples(warehouse.table("sellers")) == [
        ("s1", "01001", "Vale,\nSul", "KQ")
    ]
    assert warehouse.table(AUDIT_TABLE).first()[1:4] == ("sellers", 1, 1)


def test_refresh_replaces_existing_marts(spark, inbox):
    database = unique_name("shop")
    inbox.land("shop_orders.csv", "o,c,delivered,2025-03-01 10:00:00")
    for batch_name, total in (("first", 11), ("second", 22)):
        inbox.land(f"order_items/{batch_name}.csv", *["o,1,p,s,,10.00,1.00"] * 11)
        refresh_shop(spark, inbox.path, database)
        sales_df = spark.sql(f"SELECT * FROM {database}.sales_monthly_analysis")
        assert collect_tuples(sales_df.select("year_month", "total_orders")) == [
            ("2025-03", total)
        ]


def test_unmatched_file_is_reported_then_loaded_after_adding_alias(inbox, warehouse):
    inbox.land("orders_2025.csv", "o1", "o2")
    warehouse.load(inbox.path)
    assert collect_tuples(warehouse.unmatched_files().select("name")) == [
        ("orders_2025",)
    ]
    for _ in range(2):
        warehouse.load(inbox.path, aliases={"orders_2025": "shop_orders"})
    assert get_nonempty_row_counts(warehouse) == {"shop_orders": 2}
    assert warehouse.unmatched_files().isEmpty()


def test_deleted_unmatched_file_stays_reported_without_blocking_load(inbox, warehouse):
    inbox.land("merchants/gone.csv", "s1")
    warehouse.load(inbox.path)
    Path(inbox.path, "merchants/gone.csv").unlink()
    inbox.land("merchants/new.csv", "s2")
    warehouse.load(inbox.path, aliases={"merchants": "sellers"})
    assert get_nonempty_row_counts(warehouse) == {"sellers": 1}
    assert warehouse.unmatched_files().count() == 1


def test_load_file_loads_only_given_file_and_prevents_reloads(
    inbox, warehouse, monkeypatch
):
    monkeypatch.setattr(export_load, "FILES_PER_LOAD", 1)
    for name in ("a [1], 100%.csv", "b.csv", "c.csv"):
        inbox.land(f"sellers/{name}", "s1")
    path = f"{inbox.path}/sellers/a [1], 100%.csv"
    with pytest.raises(export_load.UnknownTable):
        warehouse.load_file(path, "merchants")
    with pytest.raises(FileNotFoundError):
        warehouse.load_file(f"{path}.missing", "sellers")
    for _ in range(2):
        warehouse.load_file(path, "sellers")
    assert get_nonempty_row_counts(warehouse) == {"sellers": 1}
    warehouse.load(inbox.path)
    warehouse.load_file(f"{inbox.path}/sellers/b.csv", "sellers")
    assert get_nonempty_row_counts(warehouse) == {"sellers": 3}


def test_published_marts_reflect_later_loads_in_another_session(
    spark, inbox, warehouse
):
    warehouse.start_from({"shop_orders": table(spark, "shop_orders", [order("o")])})
    warehouse.publish_marts()
    reader_session = spark.newSession()
    query = f"SELECT total_orders FROM {warehouse.database}.sales_monthly_analysis"
    assert collect_tuples(reader_session.sql(query)) == []
    inbox.land("order_items.csv", *["o,1,p,s,,10.00,1.00"] * 11)
    warehouse.load(inbox.path)
    assert collect_tuples(reader_session.sql(query)) == [(11,)]


def test_multipart_export_is_loaded_and_audited_as_one_file(spark, inbox, warehouse):
    raw_lines = ["s1", 's2,"two', 'lines"', "s3", "\ufeffs4"]
    lines_df = table(spark, "csv_lines", make_csv_line_rows("sellers", *raw_lines))
    write_export_files(lines_df, inbox.path, lines_per_part=2)
    assert len(list(Path(inbox.path).rglob("part-*"))) == 4
    warehouse.load(inbox.path, dialect="quoted")
    assert_same_rows(
        warehouse.table("sellers").select("seller_id", "seller_zip_code_prefix"),
        [("s1", None), ("s2", "two\nlines"), ("s3", None), ("\ufeffs4", None)],
    )
    assert collect_tuples(
        warehouse.table(AUDIT_TABLE).select("target", "row_count")
    ) == [("sellers", 4)]


def test_load_with_quarantine_does_not_rescan_export_per_table(
    spark, sample_dir, tmp_path
):
    lines_df = read_table(spark, sample_dir, "csv_lines")
    with recording(spark, str(tmp_path / "log")):
        load_with_quarantine(lines_df, str(tmp_path / "tables"))
    statements = read_query_log(spark, str(tmp_path / "log")).collect()
    assert sum(statement.read_rows for statement in statements) <= 4 * lines_df.count()


def test_only_valid_lines_are_loaded_into_typed_tables(spark, tmp_path, monkeypatch):
    # The malformed lines are synthetic test data.
    raw_lines = ["o,1,card,\\N,1.005", "o,n/a,card,1,x", "o,1", ""]
    lines_df = table(
        spark, "csv_lines", make_csv_line_rows("order_payments", *raw_lines)
    )
    result = load_with_quarantine(lines_df, str(tmp_path))

    (payment,) = result.tables["order_payments"].read().collect()
    assert (payment.payment_installments, str(payment.payment_value)) == (None, "1.01")
    assert_same_rows(
        result.quarantine.read().select("line_no", "reason", "bad_column"),
        [
            (3, "bad_value", "payment_sequential"),
            (4, "field_count", None),
            (5, "blank", None),
        ],
    )

    monkeypatch.setattr(exports, "rejected_lines", lambda df: df.limit(0))
    with pytest.raises(RowCountMismatchError, match="order_payments"):
        load_with_quarantine(lines_df, str(tmp_path))


def test_upsert_export_is_idempotent(spark, tmp_path):
    existing_orders = [order("a"), order("a"), order("b"), order("b"), order(None)]
    target = StoredTable.of(table(spark, "shop_orders", existing_orders), str(tmp_path))
    old_rows = make_csv_line_rows(
        "shop_orders", "new,,created,,,,,", "a,,shipped,,,,,", file_id=1
    )
    new_rows = make_csv_line_rows(
        "shop_orders", "a,,canceled,,,,,", "b,too,short", file_id=2
    )
    for _ in range(2):
        upsert_export(
            target,
            table(spark, "csv_lines", new_rows + old_rows),
            "shop_orders",
            "order_id",
        )
        assert_same_rows(
            target.read().select("order_id", "order_status"),
            [
                ("a", "canceled"),
                ("new", "created"),
                (None, "delivered"),
                *[("b", "delivered")] * 2,
            ],
        )


def test_batch_joins_existing_orders_and_items_exactly_once(spark, tmp_path):
    def merge(order_id: str, item_order_id: str, batch_id: int) -> bool:
        orders_df = table(spark, "shop_orders", [order(order_id)])
        items_df = table(spark, "order_items", [item(order_id), item(item_order_id)])
        return MonthlyTotals(spark, str(tmp_path)).merge(orders_df, items_df, batch_id)

    assert [merge("a", "b", 0), merge("b", "a", 1), merge("b", "a", 1)] == [
        True,
        True,
        False,
    ]
    totals_df = MonthlyTotals(spark, str(tmp_path)).read(threshold=0)
    assert collect_tuples(totals_df) == [("2025-03", 4, 3, 44, 4, 44)]


def test_batch_history_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monthly_totals, "MERGE_FACTOR", 2)
    totals = MonthlyTotals(spark, str(tmp_path))
    num_batches = 5
    orders_df = table(spark, "shop_orders", [order("a")])
    items_df = table(spark, "order_items", [item("a")])
    for batch_id in range(num_batches):
        totals.merge(orders_df, items_df, batch_id)
    assert totals.read(threshold=0).first().total_orders == num_batches**2
    for name in ("order_months", "item_totals"):
        assert StoredTable.open(spark, f"{tmp_path}/{name}").read().count() == 2


def test_export_file_is_merged_exactly_once_after_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    initial_rows = make_csv_line_rows(
        "shop_orders", "o,c,delivered,2025-03-01 10:00:00", file_id=1
    )
    initial_rows += make_csv_line_rows("order_items", "o,1,p,s,,10.00,1.00", file_id=2)
    all_rows = initial_rows + make_csv_line_rows(
        "order_items", "o,1,p,s,,10.00,1.00", file_id=3
    )
    totals = MonthlyTotals(spark, str(tmp_path))

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(KeyedTable, "merge", raise_disk_full)
        merge_export(totals, table(spark, "csv_lines", initial_rows))
    for _ in range(2):
        merge_export(totals, table(spark, "csv_lines", all_rows))
        assert totals.read(threshold=0).first().total_revenue == 22
