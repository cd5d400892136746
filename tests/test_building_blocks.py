"""Test the range join, ordered scan and size-aware join against reference results, including hot key handling."""

import math
import random
from bisect import bisect_left
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ladderkey.errors import NoSharedFolderError
from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.operators import intervals, joins
from ladderkey.operators.intervals import IntervalIndex
from ladderkey.operators.joins import join_sized
from ladderkey.operators.scans import (
    ROW_COUNT,
    max_aggregate,
    min_aggregate,
    with_row_number,
    scan,
    total,
    sum_weights_in_ranges,
)
from ladderkey.workspace import SizedFrame, get_checkpoint_dir
from tests.comparing import collect_sorted_tuples

_draw = random.Random(2)
BOUNDS = {
    "heavy tail": [_draw.lognormvariate(0, 3) for _ in range(900)],
    "nested clusters": [
        1e9 * (i % 3) + 1e3 * (i // 300) + _draw.random() for i in range(900)
    ],
    "narrow and far from zero": [4e18 + 512 * step for step in range(500)],
    "all magnitudes": [
        -math.inf,
        -1.7e308,
        0.0,
        5e-324,
        1.7e308,
        math.inf,
        *(10.0**e for e in range(-50, 50)),
    ],
    "one interval": [1.0, 2.0],
}


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def tiles(spark):
    rows = [
        (shape, *interval)
        for shape, bounds in BOUNDS.items()
        for interval in pairwise(sorted(bounds))
    ]
    return SizedFrame(
        spark.createDataFrame(rows, "shape string, low double, high double"), len(rows)
    )


def test_range_join_returns_each_matching_interval_once(spark, tiles, either_plan):
    interval_rows = collect_sorted_tuples(tiles.frame)
    probes = [
        (shape, x)
        for shape, low, high in interval_rows
        for x in (low, low / 2 + high / 2)
    ]
    probes += [
        (shape, x)
        for shape in [*BOUNDS, "unknown", None]
        for x in (None, math.nan, math.inf, -0.0, -1e300)
    ]
    index = IntervalIndex(tiles, "low", "high", ["shape"])
    joined_df = index.join(
        spark.createDataFrame(probes, "shape string, x double"), "x", "tile"
    )
    non_null = [(shape, x) for shape, x in probes if x is not None]
    expected = [
        (x, *row)
        for shape, x in non_null
        for row in interval_rows
        if row[0] == shape and row[1] <= x <= row[2]
    ]
    assert collect_sorted_tuples(joined_df, "x", "tile.*") == sorted(expected)


def test_range_join_limits_intervals_per_cell(tiles, either_plan):
    cells = IntervalIndex(tiles, "low", "high", ["shape"])._listed
    assert cells.frame.count() <= cells.rows
    assert (
        cells.frame.groupBy("_cell").count().agg(F.max("count")).first()[0]
        <= 2 * intervals.CROWDED
    )


@pytest.mark.parametrize("size", [0, 1, 6, 32, 100])
def test_array_literal_search_matches_bisect_left(spark, size):
    bounds = [3 * (i // 2) for i in range(size)]
    df = spark.range(-2, 160).selectExpr("nullif(id, -2) AS x")
    actual = collect_sorted_tuples(
        df.withColumn("below", count_below(long_array_literal(bounds), size, col("x")))
    )
    assert actual == [(None, 0), *((x, bisect_left(bounds, x)) for x in range(-1, 160))]


def test_scan_matches_reference_implementation(spark, either_plan):
    values = [None, *range(-9, 9)]
    rows = [
        (_draw.choice(["hot", "hot", None, str(i % 40)]), i, _draw.choice(values))
        for i in range(900)
    ]
    prefix_aggs = {
        "place": ROW_COUNT,
        "sum_before": total("x"),
        "top": max_aggregate("x"),
    }
    group_aggs = {"sum_all": total("x"), "least_all": min_aggregate("x")}
    result_df = scan(
        spark.createDataFrame(rows, "g string, no int, x long"),
        ["no"],
        prefix_aggs,
        group_aggs,
        ["g"],
    )

    def expected_row(group, i):
        preceding = [x for g, j, x in rows if g == group and j < i]
        non_null = [x for x in preceding if x is not None]
        group_values = [x for g, _, x in rows if g == group and x is not None]
        return (
            i,
            len(preceding),
            sum(non_null),
            max(non_null, default=None),
            sum(group_values),
            min(group_values, default=None),
        )

    assert collect_sorted_tuples(result_df, "no", *prefix_aggs, *group_aggs) == [
        expected_row(group, i) for group, i, _ in rows
    ]


def test_row_numbers_match_window_function_across_partitions(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    df = spark.range(900).selectExpr(
        "nullif(least(id % 9, 2), 0) AS g", "hash(id) AS x"
    )
    for group_cols, partition_expr in ((["g"], "g"), ([], "x IS NULL")):
        expected_df = df.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {partition_expr} ORDER BY x) - 1"
        )
        assert collect_sorted_tuples(
            with_row_number(df, ["x"], "place", group_cols)
        ) == collect_sorted_tuples(expected_df)


def test_scan_splits_skewed_group_across_partitions(spark, large_data_plans):
    df = spark.range(8000).selectExpr(
        "IF(id % 10 = 0, id, 0) AS g", "id % 2 AS x", "id"
    )
    assert (
        max_partition_fraction(scan(df, ["x", "id"], {"place": ROW_COUNT}, by=["g"]))
        < 0.2
    )


def test_scan_shuffles_input_once(spark, large_data_plans):
    result_df = scan(spark.range(8000), ["id"], {"place": ROW_COUNT})
    streamed_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("BroadcastExchange")[0]
    )
    assert streamed_plan.count("Exchange") == 1


def test_sums_weights_in_overlapping_ranges(spark, either_plan):
    points = [
        (group, float(x), _draw.randint(1, 9))
        for group in (1, 2)
        for x in range(0, 100, 2)
    ]
    ranges = [
        (_draw.randint(1, 3), i, *sorted(float(_draw.randint(-5, 105)) for _ in "lh"))
        for i in range(200)
    ]
    result_df = sum_weights_in_ranges(
        spark.createDataFrame(points, "g int, x double, weight long"),
        spark.createDataFrame(ranges, "g int, no int, low double, high double"),
        ["g"],
        ["no"],
    )
    expected = [
        (i, sum(w for g, x, w in points if g == group and low <= x <= high))
        for group, i, low, high in ranges
    ]
    assert collect_sorted_tuples(result_df, "no", "weight") == expected


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_shuffle_join_distributes_duplicate_hot_key_rows(
    spark, large_data_plans, hot_key
):
    skewed_df = spark.range(16_000, numPartitions=32).selectExpr(
        f"IF(id % 4 = 0, id, {hot_key}) AS k"
    )
    lookup_df = spark.range(8000).selectExpr("id AS k", "-id AS found")
    joined_df = join_sized(skewed_df, SizedFrame(lookup_df, 8000), ["k"], "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "k", "left")
    )
    assert max_partition_fraction(skewed_df.join(lookup_df, "k", "left")) > 0.75
    assert max_partition_fraction(joined_df) < 0.35


def fake_session(master, checkpoint_dir):
    sc = SimpleNamespace(master=master, folder=None)
    sc.getCheckpointDir = lambda: sc.folder
    sc.setCheckpointDir = lambda path: setattr(sc, "folder", path)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert get_checkpoint_dir(fake_session("local[2]", None))
    with pytest.raises(NoSharedFolderError):
        get_checkpoint_dir(fake_session("yarn", None))
