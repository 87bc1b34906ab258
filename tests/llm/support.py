"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import create_literal_df

SYLLABLES = "ba ke di lo mu na pe ri so tu va we xi yo zu än ñe".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_key0 _item0 _place0 _part0 _row0 _before0 _score0 _document0 _dropped0 item bin fill size "
    "group fingerprint line line_no tokens block bit spans label score cell rank payload a.b"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and long texts; null, extreme and reused IDs; a duplicate row."""
    rng = random.Random(99)
    duplicate_row = (9004, random_text(rng, 30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\x0b\x0c "),
        (9003, random_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 25)),
        (None, random_text(rng, 26)),
        (9005, random_text(rng, 27)),
        (9005, random_text(rng, 28)),
        (-(2**63), "ÉCOLE İ ΟΔΟΣ 漢字 😀\x00 a b é ́x"),
        (2**63 - 1, "one"),
    ]
