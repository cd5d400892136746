"""DuckDB reference SQL for the ``steps`` queries."""

from ladderkey.plans.csv_files_sql import BUILD_KEY_FILE, CODED_LINES
from ladderkey.plans.shared_sql import (
    CSV_BUCKETS,
    CSV_LINES,
    ENTRIES,
    FLAT_BOUNDS,
    FLAT_POINTS,
    bucket_ctes,
    query,
)

_BOUNDS = "min_id, max_id, min_value, max_value"
_Q = "quadratic_coefficient"
_FIRST_SPLIT = bucket_ctes("accepted", "greatest(2, d - 1)")


def _step_query(columns: str, source: str, *ctes: str) -> str:
    return query(f"SELECT {columns} FROM {source}", CSV_BUCKETS, *ctes)


CSV_SCAN = _step_query("file_id, ref, branch, value, remark", "data_lines")
CAST_VALUES = _step_query("file_id, line_no, any_number AS value", "data_lines")
DROP_MISSING = _step_query(
    "file_id, line_no, any_number AS value", "data_lines WHERE any_number IS NOT NULL"
)
DISTINCT_VALUES = _step_query("value, cnt", "points")
SORT_VALUES = _step_query("value", "points ORDER BY value")
RANK_VALUES = _step_query("id, value", "points")
GLOBAL_MIN = _step_query("min(x) AS min_plaintext", "accepted")

SEGMENT_ENDPOINTS = _step_query(_BOUNDS, "segments")
SPLINE_FIT = _step_query(
    """min_id, max_id, (max_value - min_value) / (max_id - min_id) AS gradient,
       min_value - gradient * min_id AS intercept""",
    "segments",
)
SEGMENT_SIZE = _step_query(
    "min_id, max_id, max_id - min_id + 1 AS points, max_id - min_id < threshold AS is_bucket",
    "segments",
)
SPLIT_POINT = _step_query(
    "min_id, max_id, split_id, split_value, difference",
    "tree WHERE split_id IS NOT NULL",
)
SLICE_BELOW = query(
    "SELECT id, value FROM points, tree WHERE depth = 0 AND id <= split_id",
    CSV_LINES,
    _FIRST_SPLIT,
)
SLICE_ABOVE = query(
    "SELECT id, value FROM points, tree WHERE depth = 0 AND id >= split_id",
    CSV_LINES,
    _FIRST_SPLIT,
)

BUCKETIZE = _step_query("min_id, max_id, depth, gradient, intercept", "leaves")
BUCKET_BOUNDS = _step_query(f"{_BOUNDS}, width", "leaves")
NUMBER_BUCKETS = _step_query("bucket_id, min_id, max_id", "leaves")
BUCKET_MEMBERS_SINK = _step_query(
    "min_id, max_id, count(*) AS cnt", "members GROUP BY min_id, max_id"
)
BUCKET_MEMBERS_SCAN = _step_query(
    f"id, value, gradient, intercept, {_BOUNDS}, width", "members"
)
DISTINCT_BUCKETS = _step_query(
    f"DISTINCT gradient, intercept, {_BOUNDS}, width", "members"
)
BUCKET_COUNTS = _step_query("min_id, min_value, max_value, n", "buckets")
ATTACH_BUCKET_STATS = _step_query(
    f"bucket_id, {_BOUNDS}, max_id - min_id + 1 AS members, n", "buckets"
)

QUADRATIC_COEFFICIENT = _step_query(
    f"bucket_id, gradient, intercept, {_Q}", "scaled", ENTRIES
)
MIN_SCALE_FACTOR = _step_query(
    f"bucket_id, {_Q}, width, min_scale_factor", "scaled", ENTRIES
)
MIN_FLAT_WIDTH = _step_query(
    f"bucket_id, {_Q}, width, min_scale_factor, minimum_width", "scaled", ENTRIES
)
GLOBAL_K = _step_query("bucket_id, minimum_width, k", "scaled", ENTRIES)
SCALE_FACTOR = _step_query(
    f"bucket_id, k, n, {_Q}, width, min_scale_factor, scale_factor", "scaled", ENTRIES
)
PACK_BUCKETS = _step_query(
    f"""((bucket_id - 1) * 11 + unnest(range(11)))::INTEGER AS position,
        unnest([{_BOUNDS}, width, q, scale_factor, minimum_width, k, n, bucket_id]) AS number""",
    "scaled",
    ENTRIES,
)

PRECEDING_BUCKETS = _step_query(
    "bucket_id, list_position AS listed_bucket_id", "lists", ENTRIES
)
PREFIX_WIDTHS = _step_query("bucket_id, list_position, listed_width", "lists", ENTRIES)
COEFFICIENT_BY_WIDTH = _step_query(
    f"bucket_id, width, {_Q}, source_bucket_id, listed_q", "entries", ENTRIES
)
SCALE_BY_WIDTH = _step_query(
    "bucket_id, width, scale_factor, source_bucket_id, listed_z", "entries", ENTRIES
)

PREDICT_VALUE = _step_query(
    "id, value, bucket_id, predicted", "flat_points", FLAT_POINTS
)
PLAINTEXT_REMAINDER = _step_query("id, value, remain, q, z", "flat_points", FLAT_POINTS)
FLAT_VALUE = _step_query("id, value, flat_value", "flat_points", FLAT_POINTS)

FLAT_MIN_ANCHOR = _step_query(
    "min_plaintext, flat_min_value", "bounds WHERE bucket_id = 1", FLAT_BOUNDS
)
ATTACH_GLOBALS = _step_query(
    "bucket_id, min_plaintext, flat_min_value", "bounds", FLAT_BOUNDS
)
BUILD_KEY = _step_query(
    f"bucket_id, {_BOUNDS}, n, {_Q}, scale_factor, min_encrypted_value, max_encrypted_value",
    "bounds",
    FLAT_BOUNDS,
)
KEY_PROJECTION = BUILD_KEY_FILE
KEY_CSV_SINK = _step_query(
    """bucket_id, bucket_id::INTEGER AS listed_widths, listed_widths AS listed_qs, listed_widths AS listed_zs,
       (11 * count(*) OVER ())::INTEGER AS packed_buckets""",
    "leaves",
)
ENCRYPT_COLUMN = _step_query(
    "file_id, line_no, bucket_id, code", "coded", FLAT_BOUNDS, CODED_LINES
)
