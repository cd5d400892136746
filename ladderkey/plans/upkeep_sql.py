"""DuckDB reference SQL for the queries in ``upkeep``."""

from ladderkey.plans import shared_sql as shared
from ladderkey.plans.keys_sql import WHOLE_MONOTONE_KEY
from ladderkey.plans.shared_sql import (
    AMOUNTS,
    KEYS,
    DECODABLE_ROWS,
    LATEST_CHANGES,
    bucket_ctes,
    encode_expr,
    encode_cte,
    query,
)

_RECORDS = """old_records AS (SELECT DISTINCT record_id, x FROM numbers),
new_records AS (
    SELECT record_id, x, change_id FROM winners WHERE NOT deleted
    UNION ALL SELECT record_id, x, NULL FROM old_records ANTI JOIN winners USING (record_id))"""

RECOUNT_ISSUED_BUCKETS = query(
    """SELECT key_id, bucket_no, n, distinct_values,
              (n / nullif(sum(n) OVER (PARTITION BY key_id), 0))
                  / (built_rows / sum(built_rows) OVER (PARTITION BY key_id)) AS load_ratio
       FROM (SELECT key_id, bucket_no, built_rows, count(x) AS n, count(DISTINCT x) AS distinct_values
             FROM key_buckets LEFT JOIN numbers ON x BETWEEN min_value AND max_value GROUP BY ALL)""",
    AMOUNTS,
)

KEY_DRIFT_BY_MONTH = query(
    """SELECT month_start, row_count, below_rows, above_rows,
              max(abs(coalesce(reached, 0) / row_count - share)) AS drift
       FROM (SELECT * FROM months, shares) m
       ASOF LEFT JOIN running r ON r.booked_in = m.month_start AND m.max_value >= r.x GROUP BY ALL""",
    AMOUNTS,
    KEYS,
    """dated AS (
        SELECT x, date_trunc('month', booked_at)::DATE AS booked_in FROM numbers
        WHERE x IS NOT NULL AND booked_at IS NOT NULL)""",
    """months AS (
        SELECT booked_in AS month_start, count(*) AS row_count, count(*) FILTER (x < least_value) AS below_rows,
               count(*) FILTER (x > greatest_value) AS above_rows
        FROM dated, current_key GROUP BY booked_in)""",
    "running AS (SELECT DISTINCT *, count(*) OVER (PARTITION BY booked_in ORDER BY x) AS reached FROM dated)",
    """shares AS (
        SELECT max_value, sum(built_rows) OVER (ORDER BY bucket_no) / sum(built_rows) OVER () AS share
        FROM current_buckets)""",
)

REFINE_ISSUED_KEY = query(
    f"""SELECT row_number() OVER (ORDER BY s.min_value) AS bucket_no, b.bucket_no AS old_bucket_no,
               s.min_value, s.max_value,
               IF(s.min_value = b.min_value, b.min_encrypted_value, {encode_expr("s.min_value")}) AS min_encrypted_value,
               IF(s.max_value = b.max_value, b.max_encrypted_value, {encode_expr("s.max_value")}) AS max_encrypted_value
        FROM leaves s JOIN current_buckets b ON s.min_value >= b.min_value AND s.max_value <= b.max_value""",
    AMOUNTS,
    KEYS,
    bucket_ctes(
        """(SELECT 0 AS g, x FROM numbers, current_key WHERE x BETWEEN least_value AND greatest_value
            UNION ALL SELECT 0, unnest([min_value, max_value]) FROM current_buckets)""",
        "ceil(2 * (SELECT count(*) FROM points) / (SELECT count(*) FROM current_buckets))",
        starts="""SELECT 0 AS g, low.id AS min_id, high.id AS max_id, min_value, max_value
                  FROM current_buckets JOIN points low ON low.value = min_value
                                       JOIN points high ON high.value = max_value""",
    ),
)

EXTEND_KEY_RANGE = query(
    """SELECT row_number() OVER (ORDER BY min_value) AS bucket_no, *
       FROM (SELECT 'kept' AS origin, min_value, max_value, built_rows, min_encrypted_value, max_encrypted_value
             FROM current_buckets
             UNION ALL SELECT 'below', min(x), least_value, count(*), least_code - s * count(*), least_code
             FROM outside WHERE x < least_value GROUP BY least_value, least_code, s
             UNION ALL SELECT 'above', greatest_value, max(x), count(*), greatest_code, greatest_code + s * count(*)
             FROM outside WHERE x > greatest_value GROUP BY greatest_value, greatest_code, s)""",
    AMOUNTS,
    KEYS,
    "outside AS (SELECT *, (greatest_code - least_code) / key_rows AS s FROM numbers, current_key)",
)

ROTATE_KEY = query(
    """SELECT coded_id, old_key_id, IF(status = 'rotated', new_key_id, old_key_id) AS key_id,
              IF(status = 'rotated', new_code, old_code) AS code, status
       FROM (SELECT coded_id, c.key_id AS old_key_id, c.code AS old_code, m.key_id AS new_key_id, m.code AS new_code,
                    CASE WHEN c.key_id = (SELECT key_id FROM current_key) THEN 'kept' WHEN m.x IS NULL THEN 'unreadable'
                         WHEN m.code IS NULL THEN 'out_of_range' ELSE 'rotated' END AS status
             FROM coded_amounts c LEFT JOIN moved m USING (coded_id))""",
    KEYS,
    DECODABLE_ROWS,
    encode_cte(
        "moved", "(SELECT coded_id, value AS x, k.key_id FROM readable, current_key k)"
    ),
)

MERGE_ENCODED_CHANGES = query(
    "SELECT record_id, key_id, code, change_id FROM coded",
    AMOUNTS,
    KEYS,
    LATEST_CHANGES,
    _RECORDS,
    encode_cte("coded", "(SELECT * FROM new_records, current_key)"),
)

MERGE_VALUE_COUNTS = query(
    """SELECT x AS value, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
       FROM (SELECT x, true AS is_old FROM old_records UNION ALL SELECT x, false FROM new_records)
       WHERE x IS NOT NULL GROUP BY x HAVING old_count != new_count""",
    AMOUNTS,
    LATEST_CHANGES,
    _RECORDS,
)

REBUILD_KEY_FROM_COUNTS = query(
    WHOLE_MONOTONE_KEY,
    AMOUNTS,
    LATEST_CHANGES,
    _RECORDS,
    bucket_ctes("(SELECT 0 AS g, x FROM new_records)"),
    shared.MONOTONE_KEY,
)
