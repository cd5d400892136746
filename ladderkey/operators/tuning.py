"""Bucket fit metrics and threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode, expr, lit

from ladderkey.functions.formulas import end_point_line, line_residual
from ladderkey.functions.numbers import double_sql
from ladderkey.operators.codec import Key
from ladderkey.operators.curve import Curve, build_curve_from_counts
from ladderkey.operators.joins import union_by_name
from ladderkey.operators.scans import ROW_COUNT, max_aggregate, scan
from ladderkey.operators.splitting import SplitTree, split
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
)

POINT_COUNT_SQL = "(max_id - min_id + 1)"


def first_split(curve: Curve) -> DataFrame:
    """Return one row with the root of a single column's split tree and its endpoint line."""
    tree = split(curve, max(2, curve.point_count - 1))
    return (
        tree.nodes.filter("depth = 0").drop("difference").withColumns(end_point_line())
    )


def residuals(curve: Curve) -> DataFrame:
    """Return each point's residual from the whole column's endpoint line, and its ``side`` of the first split."""
    side_sql = "CASE WHEN id < split_id THEN 'below' WHEN id = split_id THEN 'pivot' WHEN id > split_id THEN 'above' END"
    joined_df = curve.points().join(broadcast(first_split(curve)), "column_id")
    return joined_df.withColumns({**line_residual(), "side": expr(side_sql)})


def compute_fit_errors(tree: SplitTree) -> DataFrame:
    """Return each bucket's max and mean absolute residual, and the lowest point id with the max residual."""
    residuals_df = tree.members(tree.buckets()).withColumns(line_residual())
    return residuals_df.groupBy("bucket_id").agg(
        expr("count(*) AS points"),
        expr("max(difference) AS max_difference"),
        expr("avg(difference) AS mean_difference"),
        expr("max_by(id, (difference, -id)) AS worst_id"),
    )


def least_squares_lines(tree: SplitTree) -> DataFrame:
    """Fit a least-squares line of value on id per bucket, with the endpoint line's gradient for comparison."""
    # Normalize within each bucket to avoid catastrophic cancellation in narrow ranges far from zero.
    normalized_df = tree.members(tree.buckets()).selectExpr(
        "*", "double(id - min_id) AS x", "(value - min_value) / width AS y"
    )
    return (
        normalized_df.groupBy(
            "bucket_id", "min_value", "width", expr("gradient AS end_point_gradient")
        )
        .agg(
            expr("count(*) AS points"),
            expr("regr_slope(y, x) * width AS slope"),
            expr("min_value + avg(y) * width AS center_value"),
            expr("IF(count(*) = 2, 1D, least(1D, regr_r2(y, x))) AS r_squared"),
        )
        .select(
            "bucket_id",
            "points",
            "slope",
            "center_value",
            "r_squared",
            "end_point_gradient",
        )
    )


def sweep_thresholds(curve: Curve, thresholds: Sequence[int]) -> DataFrame:
    """Return the bucket count, depth and fit error of the key for each threshold.

    A segment's pivot does not depend on the threshold, so every key is derived by pruning the deepest tree.
    """
    tree = split(curve, min(thresholds))
    nodes_df = tree.nodes.withColumn("threshold", explode(lit(list(thresholds))))
    nodes_df = nodes_df.filter("parent_points IS NULL OR parent_points > threshold")
    buckets_df = nodes_df.filter(f"{POINT_COUNT_SQL} <= threshold").withColumns(
        end_point_line()
    )
    members_df = tree.members(
        SizedFrame(buckets_df, len(thresholds) * tree.bucket_count),
        layers=len(thresholds),
    )
    fit_errors_df = (
        members_df.withColumns(line_residual())
        .groupBy("threshold")
        .agg(expr("avg(difference) AS mean_difference"))
    )
    tree_stats_df = nodes_df.groupBy("threshold").agg(
        expr(f"count_if({POINT_COUNT_SQL} <= threshold) AS bucket_count"),
        expr("max(depth) AS depth"),
        expr(f"sum(IF({POINT_COUNT_SQL} > threshold, split_rows, 0)) AS boundary_rows"),
    )
    return fit_errors_df.join(broadcast(tree_stats_df), "threshold").select(
        "threshold", "bucket_count", "depth", "mean_difference", "boundary_rows"
    )


def thresholds_for_budgets(curve: Curve, budgets: Sequence[int]) -> DataFrame:
    """For each budget, compute the smallest threshold that gives at most that many buckets, without a search.

    A key has one more bucket than it has segments above the threshold, so for budget N the result is the size of
    the Nth largest segment. No threshold below ``point_count // N`` can meet the budget, so splitting stops there.
    """
    min_threshold = max(2, curve.point_count // max(budgets))
    splits_df = split(curve, min_threshold).nodes.selectExpr(
        "column_id", f"IF(split_id IS NULL, 0, {POINT_COUNT_SQL}) AS points"
    )
    largest_df = splits_df.orderBy(desc("points")).limit(max(budgets))
    sizes_df = largest_df.groupBy("column_id").agg(
        expr("sort_array(collect_list(points), false) AS sizes")
    )
    return (
        sizes_df.withColumn("budget", explode(lit(list(budgets))))
        .withColumn(
            "threshold", expr(f"greatest(get(sizes, budget - 1), {min_threshold}L)")
        )
        .selectExpr(
            "budget",
            "threshold",
            "1L + size(filter(sizes, points -> points > threshold)) AS bucket_count",
        )
    )


def merge_adjacent_buckets(tree: SplitTree, threshold: int) -> DataFrame:
    """Greedily merge adjacent buckets in ascending order while the result spans at most ``threshold`` points.

    A bucket that cannot merge with its predecessor always starts a new group, so the chains between
    such buckets are merged independently. The two children of a split can never merge, which limits
    the length of a chain to twice the depth of the tree.
    """
    leaves_df, leaf_count = tree.leaves()

    def with_running_aggs(df: DataFrame, **aggs) -> DataFrame:
        return scan(df, ["min_id"], aggs, by=["column_id"], group_rows=leaf_count)

    chain_start_sql = (
        f"IF(previous IS NULL OR max_id - previous >= {threshold}, min_id, NULL)"
    )
    chained_df = with_running_aggs(
        with_running_aggs(leaves_df, previous=max_aggregate("min_id")),
        last_opener=max_aggregate(chain_start_sql),
    )
    bucket_sql = "struct(min_id, max_id, min_value, max_value, 1L AS merged_buckets)"
    chains_df = chained_df.groupBy(
        "column_id", expr(f"coalesce({chain_start_sql}, last_opener)")
    ).agg(expr(f"sort_array(collect_list({bucket_sql})) AS chain"))
    merged_bucket_sql = """struct(done[0].min_id AS min_id, next.max_id AS max_id, done[0].min_value AS min_value,
                        next.max_value AS max_value, done[0].merged_buckets + 1 AS merged_buckets)"""
    merged_desc_sql = f"""aggregate(slice(chain, 2, size(chain)), slice(chain, 1, 1), (done, next) ->
        IF(next.max_id - done[0].min_id < {threshold},
           array({merged_bucket_sql}) || slice(done, 2, size(done)),
           array(next) || done))"""
    merged_df = with_running_aggs(
        chains_df.selectExpr("column_id", f"inline({merged_desc_sql})"),
        earlier=ROW_COUNT,
    )
    return merged_df.selectExpr(
        "earlier + 1 AS bucket_id",
        "min_id",
        "max_id",
        "min_value",
        "max_value",
        "merged_buckets",
    )


def sampled_buckets(
    numbers_df: DataFrame, fraction: float, threshold: int, seed: int = 0
) -> DataFrame:
    """Build buckets from a row sample that includes the min and max, with each bucket's sample and full row counts."""
    # Unsampled rows are aggregated into a single null-valued row, which still records their min and max.
    masked_df = numbers_df.selectExpr(
        "value AS any_value", f"IF(rand({seed}) < {fraction}, value, NULL) AS value"
    )
    counts_df = masked_df.groupBy("value").agg(
        expr("count(value) AS cnt"),
        expr("min(any_value) AS least"),
        expr("max(any_value) AS greatest"),
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df,
        least="nullif(min(least), min(value))",
        greatest="nullif(max(greatest), max(value))",
    )
    missing_extremes_sql = ", ".join(
        map(double_sql, {metrics["least"], metrics["greatest"]} - {None})
    )
    extremes_df = numbers_df.sparkSession.sql(
        f"SELECT explode(CAST(array({missing_extremes_sql}) AS array<double>)) AS value, 1L AS cnt"
    )
    sample_df = counts_df.filter("cnt > 0").select("value", "cnt").union(extremes_df)
    buckets_df = split(build_curve_from_counts(sample_df), threshold).buckets().frame
    key = Key(
        materialize_with_count(buckets_df.select("bucket_id", "min_value", "max_value"))
    )
    return (
        key.with_bucket(union_by_name(sample_df, numbers_df.select("value")))
        .groupBy("bucket.bucket_id", "bucket.min_value", "bucket.max_value")
        .agg(
            expr("sum(cnt) AS sample_rows"), expr("count_if(cnt IS NULL) AS full_rows")
        )
    )
