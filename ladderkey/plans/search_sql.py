"""DuckDB reference SQL for the ``search`` queries."""

from ladderkey.plans.shared_sql import (
    AMOUNTS,
    KEYS,
    MATCHES_REQUEST,
    DECODABLE_ROWS,
    LATEST_CHANGES,
    code_ranges_cte,
    encode_cte,
    query,
)

REWRITE_RANGE_REQUESTS = query(
    "SELECT request_id, key_id, is_empty, low_code, high_code FROM ranges",
    KEYS,
    code_ranges_cte("monotone"),
)

CODED_RANGE_COUNTS = query(
    f"""SELECT request_id, coalesce(matches, 0) AS matches, coalesce(keys_hit, 0) AS keys_hit
        FROM (SELECT DISTINCT request_id FROM range_requests) LEFT JOIN (
            SELECT request_id, count(*) AS matches, count(DISTINCT c.key_id) AS keys_hit
            FROM ranges r JOIN coded_amounts c ON {MATCHES_REQUEST} GROUP BY request_id) USING (request_id)""",
    KEYS,
    code_ranges_cte("monotone"),
)

CODED_RANGE_FIRST_PAGE = query(
    f"""SELECT request_id, generate_subscripts(page, 1)::INTEGER AS place, unnest(page).coded_id AS coded_id,
               unnest(page).value AS value
        FROM (SELECT request_id, min({{'value': value, 'coded_id': coded_id}}, 10) AS page
              FROM ranges r JOIN readable c ON {MATCHES_REQUEST} GROUP BY request_id)""",
    KEYS,
    DECODABLE_ROWS,
    code_ranges_cte("monotone"),
)

CODED_TOP_PER_ACCOUNT = query(
    """SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY value DESC, coded_id))::INTEGER AS place,
              coded_id, key_id, value
       FROM readable WHERE account_id IS NOT NULL QUALIFY place <= 3""",
    KEYS,
    DECODABLE_ROWS,
)

CODED_ORDER_STATISTICS = query(
    """SELECT key_id, segment, count(*) AS row_count, list(code ORDER BY code)[(row_count + 1) // 2] AS median_code,
              arg_min(value, code) AS min_value, list(value ORDER BY code)[(row_count + 1) // 2] AS median_value,
              arg_max(value, code) AS max_value
       FROM readable LEFT JOIN accounts USING (account_id) GROUP BY key_id, segment""",
    KEYS,
    DECODABLE_ROWS,
)

CODED_BAND_HISTOGRAM = query(
    """SELECT month_start, band, count(*) AS row_count, count(DISTINCT account_id) AS account_count
       FROM (SELECT date_trunc('month', stored_at)::DATE AS month_start, account_id,
                    (count(*) FILTER (x < least_value OR c.code >= cuts.code))::INTEGER AS band
             FROM coded_amounts c JOIN cuts ON cuts.key_id = c.key_id AND c.code BETWEEN least_code AND greatest_code
             GROUP BY coded_id, month_start, account_id)
       GROUP BY month_start, band""",
    KEYS,
    encode_cte(
        "cuts", "(SELECT *, unnest([0, 100, 1000, 10000])::DOUBLE AS x FROM monotone)"
    ),
)

CODED_EQUALITY_JOIN = query(
    """SELECT record_id, account_id, count(*) AS matches, min(coded_id) AS first_coded_id
       FROM coded JOIN coded_amounts USING (account_id, key_id, code) GROUP BY record_id, account_id""",
    AMOUNTS,
    KEYS,
    encode_cte(
        "coded",
        "(SELECT DISTINCT record_id, account_id, x, key_id FROM numbers, monotone)",
    ),
)

WRITE_SORTED_CODES = """
SELECT coded_id, key_id, code, row_number() OVER (PARTITION BY key_id ORDER BY code, coded_id) - 1 AS sort_position
FROM coded_amounts WHERE key_id IS NOT NULL AND isfinite(code)"""


SEARCH_SORTED_CODES = query(
    f"""SELECT request_id, key_id, coalesce(matches, 0) AS matches, found.* EXCLUDE (request_id, key_id, matches)
        FROM ranges LEFT JOIN (
            SELECT request_id, r.key_id, count(*) AS matches, min(sort_position) AS first_position,
                   max(sort_position) AS last_position, arg_min(coded_id, sort_position) AS first_coded_id,
                   arg_max(coded_id, sort_position) AS last_coded_id
            FROM ranges r JOIN placed c ON {MATCHES_REQUEST} GROUP BY ALL) found USING (request_id, key_id)""",
    KEYS,
    code_ranges_cte("monotone"),
    f"placed AS (SELECT s.*, account_id FROM ({WRITE_SORTED_CODES}) s JOIN coded_amounts USING (coded_id))",
)

_SORTED_WITH_RECORDS = """
SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY code, origin DESC, row_id) - 1 AS sort_position
FROM (SELECT 'stored' AS origin, coded_id AS row_id, account_id, key_id, code
      FROM coded_amounts WHERE key_id IS NOT NULL AND isfinite(code)
      UNION ALL SELECT DISTINCT 'new', record_id, account_id, key_id, code FROM coded WHERE code IS NOT NULL)"""

APPEND_SORTED_CODES = query(
    _SORTED_WITH_RECORDS,
    AMOUNTS,
    KEYS,
    encode_cte("coded", "(SELECT * FROM numbers, current_key)"),
)

DELETE_SORTED_CODES = query(
    _SORTED_WITH_RECORDS,
    AMOUNTS,
    KEYS,
    LATEST_CHANGES,
    "remaining AS (SELECT * FROM numbers WHERE record_id NOT IN (SELECT record_id FROM winners WHERE deleted))",
    encode_cte("coded", "(SELECT * FROM remaining, current_key)"),
)

CODED_ACCOUNT_STATEMENTS = query(
    """SELECT * EXCLUDE (units), (units || 'e-6')::DOUBLE AS total,
              (sum(units) OVER so_far || 'e-6')::DOUBLE AS balance, sum(unreadable_rows) OVER so_far = 0 AS is_complete
       FROM (SELECT c.account_id, date_trunc('month', c.stored_at)::DATE AS month_start, count(value) AS readable_rows,
                    count(*) - count(value) AS unreadable_rows,
                    coalesce(sum(floor(value * 1e6 + 0.5)::HUGEINT), 0) AS units
             FROM coded_amounts c LEFT JOIN readable USING (coded_id) GROUP BY ALL)
       WINDOW so_far AS (PARTITION BY account_id ORDER BY month_start NULLS LAST)""",
    KEYS,
    DECODABLE_ROWS,
)
