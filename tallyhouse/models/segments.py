"""Segment sellers by sales volume and price level using k-means.

MLlib's k-means initializes centroids randomly. This implementation derives them deterministically
from the data, so segment numbers are stable across runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_row_index
from tallyhouse.storage.scratch import materialize

Centroids = list[tuple[float, float]]


def segment_sellers(
    items: DataFrame, num_segments: int = 5, iterations: int = 10
) -> DataFrame:
    """Return each seller's ``item_count``, 1-based ``segment`` and segment centroid.

    The features are ln(1 + items sold) and ln(1 + mean price), computed over items with a positive
    price. Each iteration scans the materialized points once and collects only the centroids to the
    driver.
    """
    points = materialize(
        items.filter("seller_id IS NOT NULL AND price > 0")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("ln(1 + count(*)) AS x"),
            F.expr("ln(1 + double(sum(price)) / count(*)) AS y"),
        ),
        "seller_points",
    )
    centroids = prev_centroids = _init_centroids(points, num_segments)
    for _ in range(iterations):
        prev_centroids = centroids
        centroids = _update_centroids(points, centroids)
    return _assign_clusters(points, prev_centroids).selectExpr(
        "seller_id",
        "item_count",
        "nearest + 1 AS segment",
        f"{_centroid_axis_sql(centroids, 0)}[nearest] AS centre_x",
        f"{_centroid_axis_sql(centroids, 1)}[nearest] AS centre_y",
    )


def _init_centroids(points: DataFrame, num_segments: int) -> Centroids:
    """Split sellers by volume into ``num_segments`` equal-sized buckets and pick each median."""
    num_sellers = points.count()
    if num_sellers == 0:
        return [(0.0, 0.0)] * num_segments
    midpoints = [
        (2 * bucket + 1) * num_sellers // (2 * num_segments)
        for bucket in range(num_segments)
    ]
    seeds = with_row_index(points, "item_count", "seller_id").filter(
        F.col("position").isin(midpoints)
    )
    point_by_position = {
        seller.position: (seller.x, seller.y) for seller in seeds.collect()
    }
    return [point_by_position[position] for position in midpoints]


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``nearest``, the index of the closest centroid. Ties go to the lowest index."""
    distances = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centroids
    )
    return points.selectExpr(
        "*",
        f"array({distances}) AS distances",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
    )


def _update_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the mean of its cluster, leaving empty clusters unchanged.

    Averaging offsets avoids floating-point drift when all points coincide with their centroid.
    """
    offsets = (
        _assign_clusters(points, centroids)
        .groupBy("nearest")
        .agg(
            F.expr(f"avg(x - {_centroid_axis_sql(centroids, 0)}[nearest])"),
            F.expr(f"avg(y - {_centroid_axis_sql(centroids, 1)}[nearest])"),
        )
    )
    new_centroids = list(centroids)
    for cluster, dx, dy in offsets.collect():
        x, y = centroids[cluster]
        new_centroids[cluster] = (x + dx, y + dy)
    return new_centroids


def _centroid_axis_sql(centroids: Centroids, axis: int) -> str:
    return f"array({', '.join(f'{centroid[axis]!r}D' for centroid in centroids)})"
