"""Predict from the comment text alone whether a review has the lowest score."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_sql
from tallyhouse.models import classifier
from tallyhouse.reports.shop.satisfaction import COMMENT_COLUMN, filter_valid_scores
from tallyhouse.storage.scratch import materialize


def comment_tokens(comment: Column | str) -> Column:
    """Tokenize a comment into distinct lowercase words and symbols, dropping punctuation."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(comment), F.lit(r"[\pL\pM\pN]+|\pS"), 0)
    )


def backtest(reviews: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on comments written before ``cutoff``, save the model and score the rest."""
    comments = filter_valid_scores(reviews).filter(F.col(COMMENT_COLUMN) != "")
    examples = comments.select(
        "review_id",
        "order_id",
        F.expr("int(review_score = 1) AS is_low"),
        comment_tokens(COMMENT_COLUMN).alias("tokens"),
        F.expr(f"review_creation_date < {timestamp_sql(cutoff)} AS is_past"),
    )
    examples = materialize(examples, "comment_tokens")
    classifier.train(examples.filter("is_past"), "is_low", model_path)
    test_df = examples.filter("NOT is_past").drop("is_past")
    return classifier.score(test_df, model_path, "low_probability")
