"""DuckDB reference SQL for the queries in ``audits``."""

from ladderkey.plans.shared_sql import (
    AMOUNTS,
    KEYS,
    DECODABLE_ROWS,
    code_ranges_cte,
    encode_cte,
    query,
    decode_expr,
)

_COUNTS = (
    "counts AS (SELECT x, count(*) AS cnt FROM numbers WHERE x IS NOT NULL GROUP BY x)"
)
_ENCODED_WITH_ALL_KEYS = encode_cte("coded", "(SELECT * FROM counts, issued_keys)")

PROFILE_RAW_VALUES = query(
    r"""SELECT category,
               CASE WHEN value IS NULL OR regexp_full_match(value, '[\x00-\x20]*') THEN 'missing'
                    WHEN x IS NOT NULL THEN 'finite'
                    WHEN isinf(any_number) THEN 'infinite' ELSE 'not_number' END AS kind,
               count(*) AS row_count, count(DISTINCT record_id) AS records, count(DISTINCT value) AS spellings,
               nullif(count(DISTINCT x), 0) AS distinct_values, min(x) AS min_value, max(x) AS max_value
        FROM numbers GROUP BY category, kind""",
    AMOUNTS,
)

AUDIT_ISSUED_KEYS = query(
    """SELECT b.key_id, bucket_no, is_reversed, falls_back, count(code) AS stored_rows
       FROM faults b
       LEFT JOIN coded_amounts c ON c.key_id = b.key_id AND code BETWEEN least(lo, hi) AND greatest(lo, hi)
       GROUP BY ALL""",
    """faults AS (
        SELECT key_id, bucket_no, min_encrypted_value AS lo, max_encrypted_value AS hi, hi <= lo AS is_reversed,
               coalesce(lo < max(greatest(lo, hi)) OVER (
                   PARTITION BY key_id ORDER BY bucket_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ), false) AS falls_back
        FROM key_buckets QUALIFY is_reversed OR falls_back)""",
)

AUDIT_ORDER_PRESERVATION = query(
    """SELECT key_id, count(code) AS coded_values, count(DISTINCT code) AS distinct_codes,
              count(*) FILTER (code < previous) AS falling_steps, coalesce(max(pairs), 0) AS inverted_pairs
       FROM issued_keys LEFT JOIN steps USING (key_id) LEFT JOIN inverted USING (key_id) GROUP BY key_id""",
    AMOUNTS,
    _COUNTS,
    _ENCODED_WITH_ALL_KEYS,
    """steps AS MATERIALIZED (
        SELECT key_id, x, code, lag(code) OVER (PARTITION BY key_id ORDER BY x) AS previous,
               max(code) OVER (PARTITION BY key_id ORDER BY x) AS highest_so_far,
               min(code) OVER (PARTITION BY key_id ORDER BY x DESC) AS lowest_to_come
        FROM coded WHERE code IS NOT NULL)""",
    """inverted AS (
        SELECT a.key_id, count(*) AS pairs
        FROM (FROM steps WHERE code > lowest_to_come) a JOIN (FROM steps WHERE code < highest_so_far) b
          ON a.key_id = b.key_id AND a.x < b.x AND a.code > b.code GROUP BY a.key_id)""",
)

AUDIT_RANGE_ANSWERS = query(
    """SELECT request_id, sum(IF(is_true, cnt, 0))::BIGINT AS true_rows,
              sum(IF(is_returned, cnt, 0))::BIGINT AS returned_rows,
              sum(IF(is_true AND NOT is_returned, cnt, 0))::BIGINT AS missed_rows,
              sum(IF(is_returned AND NOT is_true, cnt, 0))::BIGINT AS extra_rows
       FROM (SELECT request_id, cnt, NOT is_empty AND x BETWEEN low_end AND high_end AS is_true,
                    code BETWEEN low_code AND high_code AS is_returned
             FROM ranges, (SELECT x, cnt, code FROM coded UNION ALL SELECT NULL, 0, NULL))
       GROUP BY request_id""",
    AMOUNTS,
    _COUNTS,
    KEYS,
    code_ranges_cte("compat_key"),
    encode_cte("coded", "(SELECT * FROM counts, compat_key)"),
)

AUDIT_ROUND_TRIP = query(
    """SELECT key_id, coalesce(sum(cnt) FILTER (code IS NULL), 0)::BIGINT AS uncoded_rows,
              coalesce(sum(cnt) FILTER (code IS NOT NULL AND back IS NULL), 0)::BIGINT AS lost_rows,
              coalesce(sum(cnt) FILTER (abs(back - x) <= 1e-6), 0)::BIGINT AS recovered_rows,
              coalesce(sum(cnt) FILTER (abs(back - x) > 1e-6), 0)::BIGINT AS wrong_rows
       FROM issued_keys LEFT JOIN (SELECT * FROM coded LEFT JOIN decoded USING (key_id, x)) USING (key_id)
       GROUP BY key_id""",
    AMOUNTS,
    _COUNTS,
    _ENCODED_WITH_ALL_KEYS,
    f"""decoded AS (
        SELECT c.key_id, x, arg_min({decode_expr("code")}, b.bucket_no) AS back
        FROM coded c
        JOIN key_buckets b ON b.key_id = c.key_id AND code BETWEEN min_encrypted_value AND max_encrypted_value
        WHERE min_encrypted_value < max_encrypted_value GROUP BY c.key_id, x)""",
)

AUDIT_STORED_CODES = query(
    """SELECT key_id,
              CASE WHEN key_mode IS NULL THEN 'unknown_key' WHEN code IS NULL THEN 'no_code'
                   WHEN inside IS NULL THEN 'no_bucket' WHEN inside >= 2 THEN 'ambiguous' ELSE 'ok' END AS status,
              count(*) AS row_count, count(*) FILTER (key_id != in_force) AS wrong_key_rows
       FROM dated LEFT JOIN issued_keys USING (key_id) LEFT JOIN covered USING (coded_id) GROUP BY key_id, status""",
    """dated AS (
        SELECT *, (SELECT k.key_id FROM issued_keys k WHERE valid_from <= stored_at
                   ORDER BY valid_from DESC, k.key_id DESC LIMIT 1) AS in_force
        FROM coded_amounts)""",
    """covered AS (
        SELECT coded_id, count(*) FILTER (code > low AND code < high) AS inside
        FROM coded_amounts c JOIN (SELECT key_id, least(min_encrypted_value, max_encrypted_value) AS low,
                                          greatest(min_encrypted_value, max_encrypted_value) AS high FROM key_buckets) b
          ON b.key_id = c.key_id AND code BETWEEN low AND high GROUP BY coded_id)""",
)

AUDIT_CODE_FLATNESS = query(
    """SELECT key_id, count(*) AS row_count, avg(u) AS mean_position,
              max(greatest(i / m - u, u - (i - 1) / m)) AS distance
       FROM (SELECT key_id, (code - least_code) / (greatest_code - least_code) AS u,
                    row_number() OVER (PARTITION BY key_id ORDER BY code) AS i, count(*) OVER (PARTITION BY key_id) AS m
             FROM coded_amounts JOIN keys USING (key_id)
             WHERE least_code < greatest_code AND code BETWEEN least_code AND greatest_code)
       GROUP BY key_id""",
    KEYS,
)

FREQUENCY_LEAKAGE = """
SELECT key_id, sum(cnt)::BIGINT AS row_count, count(*) AS distinct_codes, count(*) FILTER (cnt = 1) AS single_rows,
       sum(IF(cnt >= 10, cnt, 0))::BIGINT AS exposed_rows, max(cnt) AS top_rows, sum(-p * log2(p)) AS entropy_bits
FROM (SELECT key_id, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY key_id) AS p
      FROM coded_amounts WHERE key_id IS NOT NULL AND isfinite(code) GROUP BY key_id, code)
GROUP BY key_id"""

RANK_LEAKAGE = query(
    """SELECT key_id, count(*) AS row_count, count(*) FILTER (miss <= 1e-2 + 1e-1 * abs(value)) AS close_rows,
              list(miss ORDER BY miss)[(row_count + 1) // 2] AS median_error
       FROM (SELECT *, abs(x - value) AS miss FROM ranked JOIN known USING (place)) GROUP BY key_id""",
    AMOUNTS,
    KEYS,
    DECODABLE_ROWS,
    "known AS MATERIALIZED (SELECT x, row_number() OVER (ORDER BY x) AS place FROM numbers WHERE x IS NOT NULL)",
    """ranked AS (
        SELECT key_id, value, (r * (SELECT count(*) FROM known) + m - 1) // m AS place
        FROM (SELECT *, count(*) OVER (PARTITION BY key_id ORDER BY code) AS r, count(*) OVER (PARTITION BY key_id) AS m
              FROM readable))""",
)
