"""DuckDB reference SQL for the queries in ``datasets``."""

from ladderkey.plans.shared_sql import (
    MONOTONE_KEY,
    SCALED,
    bucket_ctes,
    encode_with_own_key_cte,
    parsed,
    query,
)

_ENTRIES = parsed("numbers", "(SELECT *, dataset_id AS g FROM dataset_values)")
_BUCKETS = bucket_ctes(
    "(SELECT * FROM numbers WHERE g IN (SELECT dataset_id FROM datasets WHERE threshold >= 2))",
    "SELECT listed.threshold FROM datasets listed WHERE listed.dataset_id = g",
)

VALIDATE_KEY_INPUTS = query(
    """SELECT dataset_id, threshold, count(entry_id) AS entries, count(x) AS finite_rows,
              count(*) FILTER (isinf(any_number)) AS infinite_rows, count(DISTINCT x) AS distinct_values,
              min(x) AS min_value, max(x) AS max_value,
              CASE WHEN threshold IS NULL OR threshold < 2 THEN 'bad_threshold'
                   WHEN distinct_values < 2 THEN 'too_few_values' ELSE 'ready' END AS status
       FROM datasets LEFT JOIN numbers USING (dataset_id) GROUP BY dataset_id, threshold""",
    _ENTRIES,
)

BUILD_DATASET_KEYS = query(
    """SELECT g AS dataset_id, bucket_id, min_id, max_id, min_value, max_value, n, quadratic_coefficient, k,
              scale_factor, min_encrypted_value, max_encrypted_value
       FROM monotone_key""",
    _ENTRIES,
    _BUCKETS,
    MONOTONE_KEY,
)

ENCODE_DATASET_VALUES = query(
    "SELECT entry_id, dataset_id, bucket_id, code FROM coded",
    _ENTRIES,
    _BUCKETS,
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "numbers"),
)

AUDIT_COMPAT_FORMULAS = query(
    """SELECT g AS dataset_id, count(*) AS bucket_count,
              count(*) FILTER (width < min_plaintext OR width > max_plaintext) AS failed_lookups,
              count(*) FILTER (scale_factor IS NULL) AS null_scales,
              count(*) FILTER (scale_factor < 0) AS negative_scales,
              count(*) FILTER (1 + 2 * q * width <= 0) AS falling_curves,
              failed_lookups = 0 AND null_scales = 0 AS buildable
       FROM (SELECT *, max(max_value) OVER (PARTITION BY g) AS max_plaintext FROM scaled) GROUP BY g""",
    _ENTRIES,
    _BUCKETS,
    SCALED,
)
