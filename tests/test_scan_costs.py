"""Tests for the cost of scans and range searches over many slices. All codes are synthetic."""

from ladderkey import workspace
from ladderkey.operators import range_search, scans
from tests.comparing import collect_sorted_tuples


def test_scan_over_many_slices_avoids_interpreted_higher_order_functions(
    spark, monkeypatch
):
    monkeypatch.setattr(scans, "SLICE_ROWS", (1, 25))
    group_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN 0.1D ELSE double(id) END AS g"
    df = spark.range(1000, numPartitions=1).selectExpr("id", group_expr)
    result_df = scans.scan(
        df, ["id"], {"earlier": scans.ROW_COUNT}, {"size": scans.ROW_COUNT}, by=["g"]
    )
    assert (
        "lambdafunction"
        not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected = [(i, i // 5, 200) if i % 5 < 3 else (i, 0, 1) for i in range(1000)]
    assert collect_sorted_tuples(result_df, "id", "earlier", "size") == expected


def test_range_search_does_not_checkpoint_store(spark, monkeypatch):
    monkeypatch.setattr(scans, "SLICE_ROWS", (1, 5_000_000))
    original_checkpoint = workspace.checkpoint_measured
    row_counts = []

    def record_row_count(df, **aggregates):
        checkpointed_df, metrics = original_checkpoint(df, **aggregates)
        row_counts.append(metrics["row_count"])
        return checkpointed_df, metrics

    monkeypatch.setattr(workspace, "checkpoint_measured", record_row_count)
    store_df = spark.range(5000, numPartitions=2).selectExpr(
        "1L AS key_id", "id % 10 AS account_id", "double(id) AS code"
    )
    requests = [
        (1, 1, None, 10.0, 4000.0),
        (2, 1, 3, 0.0, 4999.0),
        (3, 1, 3, 4.0, 12.0),
        (4, 1, 77, 0.0, 4999.0),
    ]
    schema = "request_id long, key_id long, account_id long, low_code double, high_code double"
    ranges_df = range_search.build_scoped_ranges(
        spark.createDataFrame(requests, schema).coalesce(1)
    ).frame
    result_df = range_search.summarize_range_matches(ranges_df, store_df, ["code"])
    result_df = result_df.selectExpr(
        "request_id", "matches", "first.code AS least", "last.code AS greatest"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 3991, 10.0, 4000.0),
        (2, 500, 3.0, 4993.0),
    ]
    assert max(row_counts) < 100
