"""Generate synthetic input tables with far more data quality issues than real data.

Values are sampled from small sets to produce duplicate keys, tied sums and rounding ties. A third
of the rows share a hot key, a tenth are exact duplicates, and every nullable column has nulls.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import (
    INT,
    PRICE,
    SHOP_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
)

SHOP_ROW_COUNTS = {
    "geolocation": 60,
    "customers": 300,
    "sellers": 40,
    "products": 60,
    "product_category_translation": 8,
    "shop_orders": 700,
    "order_items": 900,
    "order_payments": 400,
    "order_reviews": 300,
}
KEY_RANGES = {
    "order_id": 450,
    "customer_id": 200,
    "customer_unique_id": 80,
    "product_id": 40,
    "seller_id": 30,
    "review_id": 200,
}
HOT_KEYS = {
    "shop_orders": {"customer_id"},
    "order_items": {"order_id", "product_id", "seller_id"},
    "customers": {"customer_unique_id"},
}
WORDS = [
    *[
        "the",
        "The",
        "other",
        "theTHE",
        "acción",
        "ACCIÓN",
        "accion",
        "TARDUNou",
        "tarduntardun",
    ],
    *['"quoted"', "a,b", "\\N", "back\\slash", "no\xa0break", "vertical\vtab"],
    *["\ufeffthe", "📦"],
]
SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\r", "\f", "\n\n"]
AMOUNTS = ["10.00", "10.00", "0.01", "0.00", "-5.05", "19.99", "1.01", "99999999.99"]
STATES = ["KQ", "KQ", "KQ", "VQ", "VQ", "kq", "KQ ", ""]
CATEGORIES = ["casa", "casa", "cama", "toys", "jogo", " casa", ""]
BAD_FIELDS = [
    *[
        "",
        "\\N",
        "n/a",
        " 7",
        "7 ",
        "+7",
        "1e3",
        "007",
        "-0",
        "-0.0",
        "1.",
        ".5",
        "1.005",
        "٣",
    ],
    *["2147483648", "-2147483648", "99999999.995", "9" * 400, "NaN", '"12,50"', "7\r"],
    *["2025-02-30 10:00:00", "2025-01-01 24:00:00", "2025-01-01", "2025-1-1 00:00:00"],
]
# Midnight on the first date falls in a DST gap in the test session's time zone.
DAYS = [
    datetime(2024, 9, 8),
    datetime(2023, 9, 30),
    datetime(2024, 10, 1),
    datetime(2025, 6, 30),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: _generate_shop_rows(rng, name) for name in SHOP_SCHEMAS}
    tables["csv_lines"] = _generate_export_lines(rng)
    tables["event_feed"] = _with_duplicates(
        rng, [_random_event(rng) for _ in range(1500)]
    )
    tables["person_data"] = _with_duplicates(
        rng, [_generate_person(rng) for _ in range(9000)]
    )
    tables["query_log"] = _with_duplicates(
        rng, [_generate_log_entry(rng) for _ in range(600)]
    )
    texts = [
        None,
        "",
        " \n\t",
        "\ufeffthe start",
        *(_random_text(rng, 40) for _ in range(80)),
    ]
    tables["documents"] = [
        {"doc_id": n, "text": text} for n, text in enumerate(texts[3:] + texts)
    ]
    return tables


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10 + 1)
    rng.shuffle(rows)
    return rows


def _random_text(rng: random.Random, word_limit: int) -> str:
    return "".join(
        rng.choice(WORDS) + rng.choice(SPACES) for _ in range(rng.randrange(word_limit))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(DAYS) + timedelta(
        seconds=rng.choice([0, 0, 1800, 86_399, 86_400, 259_200])
    )


def _generate_shop_rows(rng: random.Random, table_name: str) -> list[dict]:
    def generate_value(column):
        if rng.random() < 0.06:
            return None
        if column.name in KEY_RANGES:
            is_hot_key = (
                column.name in HOT_KEYS.get(table_name, ()) and rng.random() < 1 / 3
            )
            key_index = 1 if is_hot_key else rng.randrange(KEY_RANGES[column.name])
            return f"k{key_index}" if key_index else ""
        return _random_shop_value(rng, column)

    schema = SHOP_SCHEMAS[table_name]
    rows = [
        {column.name: generate_value(column) for column in schema}
        for _ in range(SHOP_ROW_COUNTS[table_name])
    ]
    return _with_duplicates(rng, rows)


def _random_shop_value(rng: random.Random, column):
    if column.name == "order_status":
        return rng.choice(
            ["delivered"] * 9 + ["shipped", "canceled", "Delivered", "delivered "]
        )
    if column.name.endswith("_state"):
        return rng.choice(STATES)
    if "category" in column.name:
        return rng.choice(CATEGORIES)
    if "comment" in column.name:
        return _random_text(rng, 8)
    if column.dataType == TEXT:
        return rng.choice(["01001", "1001", "São Vale, Sul", ""])
    if column.dataType == INT:
        return rng.choice([1, 1, 2, 3, 4, 5, 5, 0, 10])
    if column.dataType == PRICE:
        return Decimal(rng.choice(AMOUNTS))
    if column.dataType == TIME:
        return _random_timestamp(rng)
    return rng.choice([0.0, -23.5, 90.0, 90.25, -180.0, 181.0])


def _generate_export_lines(rng: random.Random) -> list[dict]:
    """Generate CSV lines: two files per table, a header-only file, and one for an unknown table."""
    files = [("sellers", ["only,a,header"]), ("unknown", ["a,b", "1,2"])]
    for target, schema in SHOP_SCHEMAS.items():
        header = ",".join(schema.names)
        records = [
            _format_export_record(rng, row) for row in _generate_shop_rows(rng, target)
        ] + [header, " "]
        for file_records in (records[::2], records[1::2]):
            files.append((target, "\n".join([header, *file_records]).split("\n")))
    lines = [
        {
            "file_id": 10 * file_index - 30,
            "target": target,
            "line_no": line_no,
            "line_text": text,
        }
        for file_index, (target, file_lines) in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    rng.shuffle(lines)
    return lines


def _format_export_record(rng: random.Random, row: dict) -> str:
    """Serialize a row as a CSV record, occasionally injecting bad values or a wrong field count."""
    fields = [
        rng.choice(["", "\\N"]) if value is None else str(value)
        for value in row.values()
    ]
    if rng.random() < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    fields = rng.choices(
        [fields, fields[:-2], [*fields, "surplus"], []], [30, 1, 1, 1]
    )[0]
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if rng.random() < 0.03 else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _random_event(rng: random.Random) -> dict:
    return {
        "batch_id": rng.choice(
            [7, rng.randrange(-3, 42) * 2**33, rng.randrange(-3, 42) * 2**33]
        ),
        "int_col": rng.choice([417, rng.randrange(1000), rng.choice([0, 2**32 - 1])]),
        "uuid_col": rng.choice(
            ["", f"u{rng.randrange(600)}", f"u{rng.randrange(600)}"]
        ),
        "dt_col": _random_timestamp(rng),
        "str_col": rng.choice(["A", "A", "B", "a", "B ", "É", ""]),
    }


def _generate_person(rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        region, birth_date = "80", date(2000, 1, 1)
    else:
        region = rng.choice(["20", "25", "43", "59", "60", "80", "080", "80 ", ""])
        year = rng.choice(
            [1970, 1984, 1985, 1994, 1995, 2000, 2000, 2005, 2006, 2007, 2008]
        )
        birth_date = rng.choice(
            [date(year, 1, 1) + timedelta(rng.randrange(-2, 34)), DAYS[0].date()]
        )
    return {
        "id": rng.randrange(3000),
        "region": region,
        "date_birth": birth_date,
        "gender": rng.choice([0, 0, 1, 9]),
        "is_marital": rng.choice([0, 1, 1, 2]),
        "dt_create": _random_timestamp(rng),
    }


def _generate_log_entry(rng: random.Random) -> dict:
    source_table = rng.choice(
        ["person_data", "person_data_opt", "person\ndata-codec", "PERSON_DATA"]
    )
    other_entry_types = [
        "QueryStart",
        "ExceptionWhileProcessing",
        "ExceptionBeforeStart",
        "queryfinish",
    ]
    return {
        "query_id": rng.randrange(250),
        "query_text": f"SELECT 1\n{rng.choice(['FROM', 'FROM', 'from'])} default.{source_table}",
        "entry_type": rng.choice(["QueryFinish", rng.choice(other_entry_types)]),
        "event_time": _random_timestamp(rng),
        "query_duration_ms": rng.choice([0, 0, 1, 7, 10**12]),
        "memory_usage": rng.randrange(3),
        "read_rows": rng.randrange(3),
        "read_bytes": rng.randrange(2**40),
        "query_name": rng.choice(["", "a", "a", "A", f"rare{rng.randrange(30)}"]),
        "layout": rng.choice(["", "person_data", "person_data_opt", "person_data "]),
    }
