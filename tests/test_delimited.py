"""Tests for the raw and quoted delimited file dialects. The malformed lines are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime

import pytest

from tallyhouse.plans.exports.loads import csv_reviews_quoted
from tallyhouse.plans.exports.reports import csv_dialect_comparison
from tallyhouse.reports.shop.exports import parse_shop_table
from tallyhouse.sources import delimited
from tallyhouse.sources.delimited import read_delimited
from tallyhouse.sources.schemas import INT, SHOP_SCHEMAS, TEXT, schema_of
from tests.support.checks import assert_same_rows, query_duckdb
from tests.support.rows import make_csv_line_rows, table

SCHEMA = schema_of(name=TEXT, size=INT, note=TEXT)


def read_export_files(data_dir: str):
    """Yield the target, file ID, lines and ``csv.reader`` records per file of a known table."""
    files = query_duckdb(
        data_dir,
        "SELECT target, file_id, list(line_text ORDER BY line_no) FROM csv_lines GROUP BY ALL",
    )
    for target, file_id, (_, *lines) in files:
        if target in SHOP_SCHEMAS:
            records = csv.reader(io.StringIO("\n".join(lines), newline=""))
            yield target, file_id, lines, [record for record in records if record]


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (
            "raw",
            [
                ('"a"', 3, '"x'),
                ("b", None, ""),
                ("", None, None),
                ("name", None, "note"),
            ],
        ),
        ("quoted", [("a", 3, "x, y"), ("b", None, None), ("name", None, "note")]),
    ],
)
def test_only_first_line_is_treated_as_header(spark, tmp_path, dialect, expected):
    (tmp_path / "a.csv").write_bytes(
        b'name,size,note\r\n"a",3,"x, y"\r\nb,,\r\n\r\nname,size,note'
    )
    (tmp_path / "b.csv").write_text("only a header\n")
    assert_same_rows(read_delimited(spark, str(tmp_path), SCHEMA, dialect), expected)


def test_headerless_file_keeps_first_line(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("a\t1\tx\n")
    df = read_delimited(spark, str(tmp_path), SCHEMA, separator="\t", header=False)
    assert_same_rows(df, [("a", 1, "x")])


def test_parses_multiline_records_across_splits_and_bands(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    monkeypatch.setattr(delimited, "LINES_PER_BAND", 5)
    rows = [(f"r{n}", n, 'say "a|b"' + "\n" * (n % 9) + "end\\") for n in range(200)]
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file, delimiter="|", lineterminator="\n").writerows(
            [SCHEMA.names, *rows]
        )
    assert_same_rows(
        read_delimited(spark, str(tmp_path), SCHEMA, "quoted", separator="|"), rows
    )


def test_long_quoted_field_is_not_truncated(spark):
    comment = 'say "yes", ' * 50_000
    line = 'r,o,5,,"' + comment.replace('"', '""') + '"'
    lines_df = table(spark, "csv_lines", make_csv_line_rows("order_reviews", line))
    assert (
        parse_shop_table(lines_df, "order_reviews", "quoted")
        .first()
        .review_comment_message
        == comment
    )


def test_unclosed_quote_does_not_affect_later_lines_or_other_files(spark):
    malformed_rows = make_csv_line_rows(
        "sellers", 's1,"open', "s2,1", "s3,2", file_id=1
    )
    valid_rows = make_csv_line_rows("sellers", 's4,"two', 'lines"', file_id=2)
    sellers_df = parse_shop_table(
        table(spark, "csv_lines", malformed_rows + valid_rows), "sellers", "quoted"
    )
    expected = [("s1", '"open'), ("s2", "1"), ("s3", "2"), ("s4", "two\nlines")]
    assert_same_rows(sellers_df.select("seller_id", "seller_zip_code_prefix"), expected)


def test_two_unclosed_quotes_are_not_paired(spark):
    text_by_line = {
        2: 's,"open',
        300_000: 's,"open too',
        300_002: 's,"two',
        300_003: 'lines"',
    }
    when_clauses = " ".join(
        f"WHEN {line_no} THEN '{text}'" for line_no, text in text_by_line.items()
    )
    lines_df = spark.range(1, 300_004).selectExpr(
        "1 file_id",
        "'sellers' target",
        "id line_no",
        f"CASE id {when_clauses} ELSE 's,1' END line_text",
    )
    zip_counts_df = (
        parse_shop_table(lines_df, "sellers", "quoted")
        .groupBy("seller_zip_code_prefix")
        .count()
    )
    assert_same_rows(
        zip_counts_df,
        [("1", 299_998), ('"open', 1), ('"open too', 1), ("two\nlines", 1)],
    )


def test_unmatched_closing_quote_does_not_affect_later_records(spark):
    lines_df = table(
        spark,
        "csv_lines",
        make_csv_line_rows("sellers", 's1,5"', 's2,"', '"', "s3,plain"),
    )
    sellers_df = parse_shop_table(lines_df, "sellers", "quoted").select(
        "seller_id", "seller_zip_code_prefix"
    )
    assert_same_rows(sellers_df, [("s1", '5"'), ("s2", "\n"), ("s3", "plain")])


def test_quotes_inside_unquoted_fields_do_not_merge_lines(spark):
    lines = ['s1,5" nail', "s2,plain", 's3,7" nail', 's4,"two', 'lines"']
    lines_df = table(spark, "csv_lines", make_csv_line_rows("sellers", *lines))
    sellers_df = parse_shop_table(lines_df, "sellers", "quoted").select(
        "seller_id", "seller_zip_code_prefix"
    )
    expected = [
        ("s1", '5" nail'),
        ("s2", "plain"),
        ("s3", '7" nail'),
        ("s4", "two\nlines"),
    ]
    assert_same_rows(sellers_df, expected)


def test_random_quotes_commas_and_newlines_round_trip(spark):
    rng = random.Random(3)

    def random_field() -> str:
        return "".join(rng.choices('"",\n\\ a📦', k=rng.randrange(1, 7)))

    expected = [[random_field() for _ in range(4)] for _ in range(2000)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(expected)
    valid_rows = make_csv_line_rows(
        "sellers", *buffer.getvalue().split("\n"), file_id=1
    )
    malformed_rows = make_csv_line_rows(
        "sellers", *"".join(random_field() for _ in range(2000)).split("\n"), file_id=2
    )
    lines_df = table(spark, "csv_lines", valid_rows + malformed_rows)
    parsed_rows = parse_shop_table(
        lines_df, "sellers", "quoted", keep=["file_id"]
    ).collect()
    assert_same_rows([row[1:] for row in parsed_rows if row.file_id == 1], expected)


def test_unknown_dialect_is_rejected(spark):
    with pytest.raises(ValueError, match="excel"):
        parse_shop_table(table(spark, "csv_lines", []), "sellers", "excel")


def test_quoted_reviews_match_stdlib_csv_reader(spark, data_dir):
    def parse_field(text, column):
        if text in ("", "\\N"):
            return None
        if column.dataType == TEXT:
            return text
        if column.dataType == INT:
            is_valid = re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            return int(text) if is_valid else None
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            return timestamp if str(timestamp) == text else None

    schema = SHOP_SCHEMAS["order_reviews"]
    expected = [
        (file_id, *map(parse_field, record + [""] * len(schema), schema))
        for target, file_id, _, records in read_export_files(data_dir)
        if target == "order_reviews"
        for record in records
    ]
    assert_same_rows(csv_reviews_quoted(spark, data_dir), expected)


def test_dialect_comparison_matches_stdlib_csv_reader(spark, data_dir):
    record_counts = Counter()
    malformed_counts = Counter()
    for target, _, lines, records in read_export_files(data_dir):
        for dialect, parsed_records in (
            ("raw", [line.split(",") for line in lines]),
            ("quoted", records),
        ):
            for fields in parsed_records:
                record_counts[target, dialect] += 1
                malformed_counts[target, dialect] += len(fields) != len(
                    SHOP_SCHEMAS[target]
                )
    expected = [
        (*key, record_counts[key], malformed_counts[key]) for key in record_counts
    ]
    assert_same_rows(csv_dialect_comparison(spark, data_dir), expected)
