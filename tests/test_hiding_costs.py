"""Test the shuffle cost of frequency-hiding encoding (a unique code per record). Records and secret are synthetic."""

import hashlib

from ladderkey.jobs import disguise
from ladderkey.operators import joins, scans
from tests.metering import metered

RECORDS, NOTE_BYTES = 2000, 2048


def test_records_are_shuffled_only_for_deduplication_and_ranking(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scans, "SLICE_ROWS", (1, 5_000_000))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    payload_expr = f"transform(sequence(1, {NOTE_BYTES // 64}), part -> sha2(concat(id, '-', part), 512))"
    source_df = spark.range(RECORDS, numPartitions=2).selectExpr(
        "nullif(id, 7) AS no",
        "IF(id < 1000, 5, nullif(id % 300, 5)) AS pay",
        f"unhex(array_join({payload_expr}, '')) AS note",
    )
    with metered(spark) as metrics:
        result = disguise.encode_hiding_repeats(
            source_df, "no", "pay", 256, "one", f"{tmp_path}/keys", f"{tmp_path}/out"
        )
    assert metrics.bytes_shuffled < 2.5 * RECORDS * NOTE_BYTES

    def compute_tiebreak_hash(record_id):
        return (
            ""
            if record_id is None
            else hashlib.sha256(
                f"{hashlib.sha256(b'one').hexdigest()}{record_id}".encode()
            ).hexdigest()
        )

    codes_by_id = dict(result.coded.select("no", "code").collect())
    tied_ids = [None if record_id == 7 else record_id for record_id in range(1000)]
    assert sorted(tied_ids, key=codes_by_id.get) == sorted(
        tied_ids, key=compute_tiebreak_hash
    )
    assert (dict(result.ranges.select("no", "code").collect()), result.undecodable) == (
        codes_by_id,
        0,
    )
