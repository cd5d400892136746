"""DuckDB reference SQL for the queries in ``encoding``."""

from ladderkey.plans import shared_sql as shared
from ladderkey.plans.shared_sql import (
    AMOUNTS,
    KEYS,
    MONOTONE_KEY,
    bucket_ctes,
    encode_cte,
    encode_with_own_key_cte,
    query,
)

ENCODED_WITH_CURRENT_KEY = encode_cte("coded", "(SELECT * FROM numbers, current_key)")

ENCODE_TABLE = query(
    "SELECT record_id, account_id, bucket_id, code FROM coded",
    shared.AMOUNT_BUCKETS,
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "numbers"),
)

ENCODE_LINEITEM_COLUMNS = query(
    """SELECT l_orderkey, l_linenumber, p.code AS price_code, q.code AS quantity_code, d.code AS discount_code,
              t.code AS tax_code
       FROM lineitem LEFT JOIN (FROM coded WHERE g = 0) p ON p.x = l_extendedprice
                     LEFT JOIN (FROM coded WHERE g = 1) q ON q.x = l_quantity
                     LEFT JOIN (FROM coded WHERE g = 2) d ON d.x = l_discount
                     LEFT JOIN (FROM coded WHERE g = 3) t ON t.x = l_tax""",
    """cells AS (
        SELECT * FROM (SELECT unnest([0, 1, 2, 3]) AS g, unnest([l_extendedprice, l_quantity, l_discount, l_tax]) AS x
                       FROM lineitem) WHERE isfinite(x))""",
    bucket_ctes("cells", "IF(g = 0, 1024, 8)"),
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "(SELECT DISTINCT * FROM cells)"),
)

ENCODE_EVENT_TIMES = query(
    "SELECT event_id, bucket_id, code FROM coded",
    "times AS (SELECT event_id, 0 AS g, epoch_us(ts)::DOUBLE AS x FROM events)",
    bucket_ctes("times"),
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "times"),
)

COMPARE_UNDER_SHARED_KEY = query(
    """SELECT l.account_id, l.code AS limit_code, count(a.code) AS coded_rows,
              count(*) FILTER (a.code > l.code) AS over_rows, max(a.code) AS top_code
       FROM (FROM coded WHERE is_limit AND x IS NOT NULL) l
       LEFT JOIN (FROM coded WHERE NOT is_limit) a USING (account_id)
       GROUP BY l.account_id, l.code""",
    shared.parsed(
        "pool",
        """(SELECT account_id, value, false AS is_limit, 0 AS g FROM amounts
            UNION ALL SELECT account_id, spend_limit, true, 0 FROM accounts)""",
    ),
    bucket_ctes("pool"),
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "pool"),
)

BUCKET_RANGE_JOIN = query(
    """SELECT record_id, x AS value, bucket_no, x = min_value OR x = max_value AS on_bound
       FROM numbers JOIN current_buckets ON x BETWEEN min_value AND max_value""",
    AMOUNTS,
    KEYS,
)

ENCODE_WITH_ISSUED_KEY = query(
    """SELECT record_id, key_id, bucket_no, code,
              CASE WHEN x IS NULL THEN 'no_number' WHEN x < least_value THEN 'below'
                   WHEN x > greatest_value THEN 'above' ELSE 'coded' END AS status
       FROM coded""",
    AMOUNTS,
    KEYS,
    ENCODED_WITH_CURRENT_KEY,
)

ENCODE_BY_KEY_VALIDITY = query(
    "SELECT record_id, key_id, bucket_no, code FROM coded",
    AMOUNTS,
    """records AS (
        SELECT DISTINCT record_id, x, (SELECT key_id FROM issued_keys WHERE valid_from <= booked_at
                                       ORDER BY valid_from DESC, key_id DESC LIMIT 1) AS key_id
        FROM numbers)""",
    encode_cte("coded", "records"),
)

ENCODE_QUADRATIC = query(
    """SELECT record_id, bucket_no, min_encrypted_value + z * (q * d * d + d) AS code, z * (q * x * x + x) AS predicted
       FROM (SELECT * EXCLUDE (code), quadratic_coefficient AS q, scale_factor AS z, x - min_value AS d
             FROM coded LEFT JOIN key_buckets USING (key_id, bucket_no))""",
    AMOUNTS,
    KEYS,
    ENCODED_WITH_CURRENT_KEY,
)

DECODE_CODED_AMOUNTS = query(
    """SELECT c.coded_id, c.key_id, r.bucket_no, r.value,
              CASE WHEN k.key_id IS NULL THEN 'unknown_key' WHEN k.key_mode != 'monotone' THEN 'unsafe_key'
                   WHEN c.code IS NULL THEN 'no_code' WHEN r.value IS NULL THEN 'no_bucket' ELSE 'decoded' END AS status
       FROM coded_amounts c LEFT JOIN issued_keys k ON k.key_id = c.key_id
                            LEFT JOIN readable r ON r.coded_id = c.coded_id""",
    KEYS,
    shared.DECODABLE_ROWS,
)

ENCODE_TO_TARGET_DISTRIBUTION = query(
    "SELECT record_id, target_bucket_id, shaped.code FROM coded LEFT JOIN shaped ON f = coded.code",
    AMOUNTS,
    bucket_ctes(
        "(SELECT g, x FROM numbers UNION ALL SELECT 1, value + 0::DOUBLE FROM events WHERE isfinite(value))"
    ),
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "numbers"),
    "spaces AS (SELECT g, min(min_encrypted_value) AS lo, max(max_encrypted_value) AS hi FROM monotone_key GROUP BY g)",
    f"""shaped AS (
        SELECT f, min(bucket_id) AS target_bucket_id, arg_min({shared.decode_expr("y")}, bucket_id) AS code
        FROM (SELECT DISTINCT code AS f, t.lo + ((f - s.lo) / (s.hi - s.lo)) * (t.hi - t.lo) AS y, t.hi
              FROM coded, spaces s, spaces t WHERE s.g = 0 AND t.g = 1)
        JOIN monotone_key b ON b.g = 1 AND least(y, hi) <= max_encrypted_value GROUP BY f)""",
)

# Covers every output column of ``encode_hiding_repeats`` except ``code``, which depends on the secret.
RANGES_OF_REPEATS = query(
    """SELECT record_id, bucket_id, lo + (b / m) * (hi - lo) AS low_code, lo + ((b + e) / m) * (hi - lo) AS high_code
       FROM (SELECT record_id, bucket_id, min_encrypted_value AS lo, max_encrypted_value AS hi,
                    rank() OVER (PARTITION BY bucket_id ORDER BY x) - 1 AS b, count(*) OVER (PARTITION BY x) AS e,
                    count(*) OVER (PARTITION BY bucket_id) AS m
             FROM (SELECT DISTINCT record_id, x, bucket_id FROM coded) LEFT JOIN monotone_key USING (bucket_id))""",
    shared.AMOUNT_BUCKETS,
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "numbers"),
)

SEARCH_HIDDEN_REPEATS = query(
    """SELECT request_id, coalesce(matches, 0) AS matches, least_value, greatest_value
       FROM requests LEFT JOIN (
           SELECT request_id, count(*) AS matches, min(x) AS least_value, max(x) AS greatest_value
           FROM requests r JOIN (SELECT DISTINCT record_id, account_id, x FROM numbers) n ON x BETWEEN low AND high
           WHERE NOT isnan(high) AND (r.account_id IS NULL OR r.account_id = n.account_id)
           GROUP BY request_id) USING (request_id)""",
    AMOUNTS,
    """requests AS (
        SELECT DISTINCT request_id, account_id, coalesce(low_value, '-inf'::DOUBLE) AS low,
                        coalesce(high_value, 'inf'::DOUBLE) AS high
        FROM range_requests)""",
)
