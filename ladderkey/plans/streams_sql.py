"""DuckDB reference SQL for the output of the ``streams`` queries once all input is processed."""

from ladderkey.plans import shared_sql as shared
from ladderkey.plans.encoding_sql import ENCODED_WITH_CURRENT_KEY
from ladderkey.plans.shared_sql import AMOUNTS, KEYS, query

STREAM_ENCODE_AMOUNTS = query(
    "SELECT DISTINCT record_id, account_id, key_id, bucket_no, code FROM coded WHERE code IS NOT NULL",
    AMOUNTS,
    KEYS,
    ENCODED_WITH_CURRENT_KEY,
)

STREAM_MERGE_CHANGES = query(
    "SELECT record_id, change_id, deleted, code FROM coded",
    KEYS,
    shared.LATEST_CHANGES,
    shared.encode_cte("coded", "(SELECT * FROM winners, current_key)"),
)

STREAM_RANGE_ANSWERS = query(
    f"""SELECT * FROM (SELECT DISTINCT request_id FROM range_requests) LEFT JOIN (
            SELECT request_id, min(value) AS least_value, max(value) AS greatest_value
            FROM ranges r JOIN readable c ON {shared.MATCHES_REQUEST} GROUP BY request_id) USING (request_id)""",
    KEYS,
    shared.DECODABLE_ROWS,
    shared.code_ranges_cte("monotone"),
)

STREAM_BUCKET_COUNTS = query(
    """SELECT bucket_no, count(*) AS n, min(x) AS least_seen, max(x) AS greatest_seen
       FROM numbers JOIN current_buckets ON x BETWEEN min_value AND max_value GROUP BY bucket_no""",
    AMOUNTS,
    KEYS,
)

STREAM_OUT_OF_RANGE_WINDOWS = query(
    """SELECT window_start, count(*) AS row_count, count(*) FILTER (x < least_value) AS below_rows,
              count(*) FILTER (x > greatest_value) AS above_rows, 200 * (below_rows + above_rows) > row_count AS renew
       FROM (SELECT x, booked_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
             FROM numbers WHERE x IS NOT NULL AND booked_at IS NOT NULL), current_key
       GROUP BY window_start""",
    AMOUNTS,
    KEYS,
)

STREAM_DOMAIN_GROWTH = query(
    """SELECT first_day, count(*) AS new_values, (sum(count(*)) OVER (ORDER BY first_day))::BIGINT AS total_values
       FROM (SELECT min(booked_at)::DATE AS first_day FROM numbers
             WHERE x IS NOT NULL AND booked_at IS NOT NULL GROUP BY x)
       GROUP BY first_day""",
    AMOUNTS,
)

STREAM_CSV_VALUE_COUNTS = query(
    "SELECT x AS value, count(*) AS cnt, count(DISTINCT file_id) AS file_count FROM accepted GROUP BY x",
    shared.CSV_LINES,
)
