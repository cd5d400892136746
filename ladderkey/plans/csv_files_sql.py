"""DuckDB reference SQL for the queries in ``csv_files``."""

from ladderkey.plans.shared_sql import (
    CSV_BUCKETS,
    CSV_LINES,
    FLAT_BOUNDS,
    encode_cte,
    query,
)

CODED_LINES = encode_cte("coded", "accepted", key="bounds", by="g", no="bucket_id")

INGEST_CSV_VALUES = query(
    "SELECT file_id, ref, branch, x AS value FROM accepted", CSV_LINES
)

BUILD_KEY_FILE = query(
    """SELECT bucket_id, min_id, max_id, min_value, max_value, width, quadratic_coefficient, scale_factor,
              min_remain, max_remain, min_encrypted_value, max_encrypted_value, min_predict, max_predict,
              min_plaintext, flat_min_value
       FROM bounds""",
    CSV_BUCKETS,
    FLAT_BOUNDS,
)

ENCODE_CSV_WITH_KEY_FILE = query(
    "SELECT file_id, ref, branch, bucket_id, code FROM coded",
    CSV_BUCKETS,
    FLAT_BOUNDS,
    CODED_LINES,
)

AUDIT_CSV_FILES = query(
    """SELECT * EXCLUDE (content), nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
       FROM (SELECT file_id, header_ok, count(*) FILTER (line_no > 1 AND is_blank) AS blank_lines,
                    count(*) FILTER (line_no > 1 AND header_ok AND x IS NOT NULL) AS accepted_lines,
                    count(*) FILTER (line_no > 1 AND NOT is_blank AND (NOT header_ok OR x IS NULL)) AS rejected_lines,
                    string_agg(line_text, chr(10) ORDER BY line_no) AS content
             FROM lines GROUP BY file_id, header_ok)""",
    CSV_LINES,
)
