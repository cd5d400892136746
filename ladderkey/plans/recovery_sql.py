"""DuckDB reference SQL for the ``recovery`` queries."""

from ladderkey.plans import shared_sql as shared
from ladderkey.plans.csv_files_sql import BUILD_KEY_FILE, CODED_LINES
from ladderkey.plans.shared_sql import (
    KEYS,
    MONOTONE_KEY,
    bucket_ctes,
    encode_cte,
    encode_with_own_key_cte,
    query,
    decode_expr,
)


def _decode_candidates_cte(source: str, key_condition: str) -> str:
    """Build the ``offers`` CTE: candidate decoded values ``v`` for each code in ``source``, per matching bucket."""
    low = "min_encrypted_value"
    high = "max_encrypted_value"
    return f"""offers AS MATERIALIZED (
    SELECT * FROM (
        SELECT coded_id, b.key_id, code AS old_code, unnest([IF(code = {low}, min_value, NULL),
               IF(code = {high}, max_value, NULL), IF(code IN ({low}, {high}), NULL, {decode_expr("code")})]) AS v
        FROM {source} c JOIN key_buckets b
          ON {key_condition} AND code BETWEEN least({low}, {high}) AND greatest({low}, {high}))
    WHERE v IS NOT NULL)"""


DECODE_TABLE = query(
    """SELECT record_id, account_id, code, d.value, abs(d.value - x) AS error, max(error) OVER () AS max_error,
              code_numbers
       FROM coded LEFT JOIN decoded d USING (code)""",
    shared.AMOUNT_BUCKETS,
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "numbers"),
    f"""decoded AS (
        SELECT code, code_numbers, arg_min({decode_expr("code")}, bucket_id) AS value
        FROM (SELECT code, count(DISTINCT x) AS code_numbers FROM coded GROUP BY code)
        JOIN (SELECT *, bucket_id = max(bucket_id) OVER () AS is_last FROM monotone_key) b
          ON code <= max_encrypted_value OR is_last GROUP BY ALL)""",
)

RESUME_KEY_FILE = BUILD_KEY_FILE

RESTORE_CODED_CSV = query(
    """SELECT file_id, ref, branch, candidates, least_value, greatest_value,
              IF(candidates = 1, least_value, NULL) AS value
       FROM coded JOIN (SELECT code, count(*) AS candidates, min(x) AS least_value, max(x) AS greatest_value
                        FROM (SELECT DISTINCT code, x FROM coded) GROUP BY code) USING (code)""",
    shared.CSV_BUCKETS,
    shared.FLAT_BOUNDS,
    CODED_LINES,
)

MIGRATE_COMPAT_CODES = query(
    """SELECT coded_id, c.key_id AS old_key_id, coalesce(meanings, 0) AS candidates,
              CASE WHEN candidates = 0 THEN 'unreadable' WHEN candidates > 1 THEN 'ambiguous'
                   WHEN m.code IS NULL THEN 'out_of_range' ELSE 'moved' END AS status,
              IF(status = 'moved', m.key_id, c.key_id) AS key_id, IF(status = 'moved', m.code, c.code) AS code
       FROM compat_rows c LEFT JOIN moved m USING (coded_id)""",
    KEYS,
    "compat_rows AS (FROM coded_amounts SEMI JOIN (FROM keys WHERE key_mode = 'compat') USING (key_id))",
    _decode_candidates_cte("compat_rows", "b.key_id = c.key_id"),
    "readings AS (SELECT coded_id, count(DISTINCT v) AS meanings, min(v) AS x FROM offers GROUP BY coded_id)",
    encode_cte("moved", "(SELECT readings.*, key_id FROM readings, current_key)"),
)

RECOVER_LOST_KEY_IDS = query(
    """SELECT l.coded_id, l.key_id AS old_key_id, count(DISTINCT t.key_id) AS fitting_keys,
              CASE fitting_keys WHEN 0 THEN 'lost' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
              IF(fitting_keys = 1, min(t.key_id), l.key_id) AS key_id
       FROM lost l LEFT JOIN tried t ON t.coded_id = l.coded_id AND t.code = l.code GROUP BY l.coded_id, l.key_id""",
    "lost AS (FROM coded_amounts ANTI JOIN issued_keys USING (key_id))",
    _decode_candidates_cte("lost", "true"),
    encode_cte("tried", "(SELECT *, floor(v * 1e6 + 0.5) / 1e6 AS x FROM offers)"),
)

RENEW_STORE_KEY = query(
    "SELECT origin, row_id, account_id, bucket_id, code FROM coded",
    shared.AMOUNTS,
    KEYS,
    shared.DECODABLE_ROWS,
    """together AS MATERIALIZED (
        SELECT 0 AS g, 'stored' AS origin, coded_id AS row_id, c.account_id, floor(value * 1e6 + 0.5) / 1e6 AS x
        FROM coded_amounts c LEFT JOIN readable USING (coded_id)
        UNION ALL SELECT DISTINCT 0, 'new', record_id, account_id, x FROM numbers)""",
    bucket_ctes("together"),
    MONOTONE_KEY,
    encode_with_own_key_cte("coded", "together"),
)
