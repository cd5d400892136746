"""Test scan counts and edge-case rows when encoding and decoding a table. All records are synthetic."""

import pytest

from ladderkey.errors import LadderKeyError
from ladderkey.jobs import protect
from ladderkey.operators import joins
from ladderkey.operators.codec import Key
from ladderkey.sources.files import write_table
from tests.comparing import collect_sorted_tuples
from tests.metering import metered

ROWS = 5000
CODED_SCHEMA = "id long, bucket_id long, code double"


def test_source_is_not_rescanned_for_row_count_or_report_result(spark, tmp_path):
    source_df = write_table(
        spark.range(ROWS).selectExpr("id", "string(id % 10) AS pay"),
        f"{tmp_path}/source",
    )
    with metered(spark) as encode_metrics:
        encoded_df = protect.encode_table(
            source_df, "pay", 4, f"{tmp_path}/key", f"{tmp_path}/coded"
        )
    with metered(spark) as decode_metrics:
        decoded_df = protect.decode_table(
            encoded_df, f"{tmp_path}/key", f"{tmp_path}/restored", "pay"
        )
    assert (encode_metrics.rows_read // ROWS, decode_metrics.rows_read // ROWS) == (
        3,
        2,
    )

    report_df = protect.write_decoding_report(
        decoded_df, source_df, "id", "pay", f"{tmp_path}/report"
    )
    assert not set(report_df.inputFiles()) & {
        *decoded_df.inputFiles(),
        *source_df.inputFiles(),
    }
    assert report_df.count() == ROWS


def test_report_preserves_rows_with_null_duplicate_and_unmatched_ids(spark, tmp_path):
    source = [(None, "1"), (1, "1"), (1, "1.0"), (2, "1.5"), (3, None), (4, "x")]
    decoded = [
        (None, 5.0, 1.0),
        *[(1, 5.0, 1.0)] * 2,
        (2, 5.0, 1.0),
        (3, None, None),
        (4, None, None),
        (9, 7.0, 2.0),
    ]
    source = spark.createDataFrame(source, "id long, pay string")
    decoded = spark.createDataFrame(decoded, "id long, code double, pay double")

    report_df = protect.write_decoding_report(
        decoded, source, "id", "pay", f"{tmp_path}/report"
    )
    assert report_df.orderBy("id").select(
        "id", "error", "max_error", "code_numbers"
    ).collect() == [
        (None, None, 0.5, 2),
        *[(1, 0, 0.5, 2)] * 2,
        (2, 0.5, 0.5, 2),
        (3, None, 0.5, None),
        (4, None, 0.5, None),
        (9, None, 0.5, 1),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/report/summary")) == [
        (0.5, 2, 1)
    ]

    assert protect.write_decoding_report(
        decoded.limit(0), source, "id", "pay", f"{tmp_path}/report"
    ).isEmpty()
    summary_df = spark.read.parquet(f"{tmp_path}/report/summary")
    assert summary_df.dtypes == [
        ("max_error", "double"),
        ("codes", "bigint"),
        ("shared_codes", "bigint"),
    ]
    assert collect_sorted_tuples(summary_df) == [(None, 0, 0)]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_row_count_check_accepts_empty_table_and_detects_dropped_row(
    spark, numbers, tmp_path, monkeypatch, broadcast_rows
):
    key_path = f"{tmp_path}/key"
    output_path = f"{tmp_path}/restored"
    protect.build_monotone_key(numbers([1, 2, 3]), "value", 4, key_path)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    empty_df = write_table(spark.createDataFrame([], CODED_SCHEMA), f"{tmp_path}/empty")
    assert protect.decode_table(empty_df, key_path, output_path).isEmpty()

    monkeypatch.setattr(
        Key, "decode_extended", lambda _, df, value: df.filter("code IS NOT NULL")
    )
    with pytest.raises(LadderKeyError, match="has 1 rows, but its source has 2"):
        protect.decode_table(
            spark.createDataFrame([(1, 1, 1.0), (2, None, None)], CODED_SCHEMA),
            key_path,
            output_path,
        )
