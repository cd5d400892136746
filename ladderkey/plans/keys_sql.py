"""DuckDB reference SQL for the queries in ``keys``."""

from ladderkey.plans import shared_sql as shared
from ladderkey.plans.shared_sql import AMOUNT_BUCKETS, AMOUNTS, query

_BOUNDS = "min_id, max_id, min_value, max_value"
_COMPAT_BUCKETS = (
    f"{AMOUNTS},\n{shared.bucket_ctes('numbers', shared.COMPAT_THRESHOLD)}"
)

CLEAN_VALUES = query(
    "SELECT record_id, any_number AS value FROM numbers WHERE any_number IS NOT NULL",
    AMOUNTS,
)

RANK_DISTINCT_VALUES = query("SELECT id, value, cnt FROM points", AMOUNT_BUCKETS)

SPLINE_RESIDUALS = query(
    """SELECT id, value, (max_value - min_value) / (max_id - min_id) AS gradient,
              min_value - gradient * min_id AS intercept,
              gradient * id + intercept AS prediction, abs(prediction - value) AS difference,
              CASE sign(id - split_id) WHEN -1 THEN 'below' WHEN 0 THEN 'pivot' WHEN 1 THEN 'above' END AS side
       FROM points JOIN tree USING (g) WHERE depth = 0""",
    AMOUNTS,
    shared.bucket_ctes("numbers", "greatest(2, d - 1)"),
)

BUCKETIZE_VALUES = query(
    f"SELECT bucket_id, {_BOUNDS}, width, gradient, intercept FROM leaves",
    AMOUNT_BUCKETS,
)

SPLIT_TREE = query(
    "SELECT min_id, max_id, max_id - min_id + 1 AS points, depth, split_id, split_value, difference FROM tree",
    AMOUNT_BUCKETS,
)

EXPORT_BUCKET_MEMBERS = query(
    f"SELECT id, value, gradient, intercept, {_BOUNDS}, width FROM members",
    AMOUNT_BUCKETS,
)

RELOAD_BUCKET_MEMBERS = query(
    f"SELECT bucket_id, gradient, intercept, {_BOUNDS}, width, max_id - min_id + 1 AS members, n FROM buckets",
    AMOUNT_BUCKETS,
)

WHOLE_MONOTONE_KEY = f"""
SELECT bucket_id, {_BOUNDS}, width, n, quadratic_coefficient, k, scale_factor, min_encrypted_value, max_encrypted_value
FROM monotone_key"""

BUILD_MONOTONE_KEY = query(WHOLE_MONOTONE_KEY, AMOUNT_BUCKETS, shared.MONOTONE_KEY)

CUT_COARSER_KEY = query(
    WHOLE_MONOTONE_KEY,
    AMOUNTS,
    shared.bucket_ctes("numbers", "1024"),
    shared.MONOTONE_KEY,
)

SCALE_BUCKETS = query(
    f"""SELECT bucket_id, {_BOUNDS}, width, n, quadratic_coefficient, min_scale_factor, minimum_width, k, scale_factor
        FROM scaled""",
    _COMPAT_BUCKETS,
    shared.SCALED,
)

WIDTH_LOOKUPS = query("SELECT * FROM lists", _COMPAT_BUCKETS, shared.ENTRIES)

FLAT_BOUNDS = query(
    "SELECT bucket_id, min_remain, max_remain, min_encrypted_value, max_encrypted_value FROM bounds",
    _COMPAT_BUCKETS,
    shared.FLAT_BOUNDS,
)

FLAT_VALUES = query(
    "SELECT id, value, bucket_id, predicted, remain, flat_value FROM flat_points",
    _COMPAT_BUCKETS,
    shared.FLAT_POINTS,
)
