"""Review reports: scores by category and delivery delay, and word frequencies in comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.exact import percent, ratio
from tallyhouse.functions.words import contains_term, tokenize_words
from tallyhouse.operators.joins import sums
from tallyhouse.operators.ranking import summary_rank, top_n_per_group
from tallyhouse.operators.words import count_words
from tallyhouse.reports.shop.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    delivered,
    order_categories,
)

COMMENT_COLUMN = "review_comment_message"


def filter_valid_scores(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a score from 1 to 5."""
    return reviews.filter(F.col("review_score").between(1, 5))


def scores_by_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    threshold: int = 10,
) -> DataFrame:
    """Rank categories by average score, counting each delivered order once per category.

    Each order uses the score of its most recently answered review, breaking ties by lowest score.
    Categories with ``threshold`` orders or fewer are excluded.
    """
    review_priority = F.struct("review_answer_timestamp", -F.col("review_score"))
    scores = (
        filter_valid_scores(reviews)
        .groupBy("order_id")
        .agg(F.max_by("review_score", review_priority).alias("score"))
    )
    scored_orders = (
        delivered(orders).select("order_id").distinct().join(scores, "order_id", "left")
    )
    category_totals = (
        order_categories(items, products)
        .join(scored_orders, "order_id")
        .groupBy("category_name")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(score) AS reviewed_orders"),
            F.expr("sum(score) AS score_sum"),
            F.expr("count_if(score = 1) AS lowest_scores"),
        )
    )
    return category_totals.filter(F.col("order_count") > threshold).select(
        "category_name",
        "order_count",
        "reviewed_orders",
        ratio("score_sum", "reviewed_orders").alias("avg_review_score"),
        percent("lowest_scores", "reviewed_orders").alias("low_score_percentage"),
        summary_rank("try_divide(score_sum, reviewed_orders)").alias(
            "satisfaction_rank"
        ),
    )


def scores_by_days_late(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date (negative if early).

    An order with multiple delivery records counts once, using its maximum delay. Identical review
    rows are deduplicated.
    """
    order_delays = (
        delivered(orders, "order_id", DELIVERED_AT, ESTIMATED_DELIVERY_AT)
        .groupBy("order_id")
        .agg(
            F.max(days_between(DELIVERED_AT, ESTIMATED_DELIVERY_AT)).alias("days_late")
        )
    )
    scores = (
        filter_valid_scores(reviews)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS scores"),
            F.expr("sum(review_score) AS score_sum"),
            F.expr("count_if(review_score = 1) AS lowest_scores"),
        )
    )
    return (
        order_delays.join(scores, "order_id", "left")
        .groupBy("days_late")
        .agg(
            F.count("*").alias("order_count"),
            *sums("scores", "score_sum", "lowest_scores")
        )
        .select(
            "days_late",
            "order_count",
            F.zeroifnull("scores").alias("review_count"),
            ratio("score_sum", "scores").alias("avg_review_score"),
            percent("lowest_scores", "scores").alias("low_score_percentage"),
        )
    )


def frequent_words_by_score(reviews: DataFrame, top: int = 50) -> DataFrame:
    """Return the comment words ranked up to ``top`` by frequency per score, with their share."""
    word_counts = count_words(
        filter_valid_scores(reviews), COMMENT_COLUMN, within=["review_score"]
    )
    return top_n_per_group(word_counts, "review_score", "cnt", top).select(
        "review_score",
        "word",
        "cnt",
        F.col("rank").alias("word_rank"),
        percent("cnt", "group_total").alias("share_percent"),
    )


def term_mentions_by_category(
    reviews: DataFrame, items: DataFrame, products: DataFrame, term: str
) -> DataFrame:
    """Count the words containing ``term``, and the reviews they appear in, for each category.

    Identical review rows are deduplicated, and a review counts once for each category in its order.
    """
    match_count = F.array_size(
        F.filter(tokenize_words(COMMENT_COLUMN), lambda word: contains_term(word, term))
    )
    order_mentions = (
        reviews.distinct()
        .select("order_id", F.zeroifnull(match_count).alias("matches"))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count_if(matches > 0) AS mentioning_reviews"),
            F.expr("sum(matches) AS term_total"),
        )
    )
    return (
        order_categories(items, products)
        .join(order_mentions, "order_id")
        .groupBy("category_name")
        .agg(*sums("review_count", "mentioning_reviews", "term_total"))
        .withColumn("mention_percentage", percent("mentioning_reviews", "review_count"))
    )
