"""Shared DuckDB CTEs and expressions used to compute the queries' expected results.

They implement each definition directly, using all-pairs joins and one split per recursion step, and
share no code with the Spark jobs. Hexadecimal floats are the only numeric format they do not parse.
"""


def query(select: str, *ctes: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from ``ctes`` and the final ``select``."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def number(text_expr: str) -> str:
    """Build an expression that parses text as a finite or infinite double, or null if it is not numeric."""
    normalized = (
        rf"lower(regexp_replace({text_expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"
    )
    return rf"""(CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
                      THEN TRY_CAST(rtrim({normalized}, 'df') AS DOUBLE)
                      WHEN regexp_full_match({normalized}, '[+-]?inf(inity)?')
                      THEN TRY_CAST({normalized} AS DOUBLE) END + 0::DOUBLE)"""


def parsed(name: str, source: str, text_expr: str = "value") -> str:
    """Build a CTE that adds the parsed value to ``source`` as ``any_number`` and, if finite, as ``x``."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, IF(isfinite(any_number), any_number, NULL) AS x
    FROM (SELECT *, {number(text_expr)} AS any_number FROM {source}))"""


def encode_expr(value: str, bucket: str = "b") -> str:
    """Build an expression that encodes ``value`` by linear interpolation within ``bucket``."""
    low = f"{bucket}.min_encrypted_value"
    high = f"{bucket}.max_encrypted_value"
    return f"({low} + (({value} - {bucket}.min_value) / ({bucket}.max_value - {bucket}.min_value)) * ({high} - {low}))"


def decode_expr(code: str) -> str:
    """Build an expression that decodes ``code`` using the bucket aliased as ``b``."""
    fraction = f"(({code} - b.min_encrypted_value) / (b.max_encrypted_value - b.min_encrypted_value))"
    return f"(b.min_value + {fraction} * (b.max_value - b.min_value))"


def encode_cte(
    name: str,
    source: str,
    value_col: str = "x",
    key: str = "key_buckets",
    by: str = "key_id",
    no: str = "bucket_no",
) -> str:
    """Build a CTE that adds to ``source`` the lowest-numbered bucket containing ``value_col`` and its ``code``."""
    return f"""{name} AS MATERIALIZED (
    SELECT r.*, c.{no}, c.code FROM {source} r LEFT JOIN (
        SELECT v.{by}, v.x, min(b.{no}) AS {no}, arg_min({encode_expr("v.x")}, b.{no}) AS code
        FROM (SELECT DISTINCT {by}, {value_col} AS x FROM {source}) v
        JOIN {key} b ON b.{by} = v.{by} AND v.x BETWEEN b.min_value AND b.max_value GROUP BY v.{by}, v.x
    ) c ON c.{by} = r.{by} AND c.x = r.{value_col})"""


def encode_with_own_key_cte(name: str, source: str) -> str:
    """Build a CTE that encodes ``source`` under ``monotone_key``. Requires the columns ``g`` and ``x``."""
    return encode_cte(name, source, key="monotone_key", by="g", no="bucket_id")


_WHOLE_COLUMNS = """SELECT g, count(*) AS d, min(id) AS min_id, max(id) AS max_id, min(value) AS min_value,
           max(value) AS max_value FROM points GROUP BY g HAVING d >= 2"""


def bucket_ctes(
    source: str,
    threshold: str = "256",
    tolerance: str = "-1",
    starts: str = _WHOLE_COLUMNS,
) -> str:
    """Build the ``points``, ``tree`` and ``buckets`` CTEs for each group ``g``.

    ``threshold`` may reference ``g`` and its distinct value count ``d``.
    """
    gradient = "((s.max_value - s.min_value) / (s.max_id - s.min_id))"
    residual = (
        f"abs({gradient} * p.id + (s.min_value - {gradient} * s.min_id) - p.value)"
    )
    split_points = f"""SELECT s.*, p.value AS split_value, {residual} AS difference
        FROM (SELECT *, unnest(range(min_id + 1, max_id)) AS split_id
              FROM segments WHERE max_id - min_id + 1 > threshold) s
        JOIN points p ON p.g = s.g AND p.id = s.split_id
        QUALIFY row_number() OVER (
            PARTITION BY s.g, s.min_id, s.max_id
            ORDER BY difference DESC, abs(2 * p.id - s.min_id - s.max_id), p.id) = 1"""

    return f"""points AS MATERIALIZED (
    SELECT g, row_number() OVER (PARTITION BY g ORDER BY x) - 1 AS id, x AS value, count(*) AS cnt
    FROM {source} WHERE x IS NOT NULL GROUP BY g, x),
segments AS (
    SELECT g, ({threshold})::BIGINT AS threshold, 0 AS depth, min_id, max_id, min_value, max_value
    FROM ({starts})
    UNION ALL
    SELECT g, threshold, depth + 1, IF(is_upper, split_id, min_id), IF(is_upper, max_id, split_id),
           IF(is_upper, split_value, min_value), IF(is_upper, max_value, split_value)
    FROM (SELECT *, unnest([false, true]) AS is_upper FROM ({split_points}) WHERE difference > {tolerance})),
tree AS (SELECT * FROM segments NATURAL LEFT JOIN ({split_points})),
leaves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY g ORDER BY min_id) AS bucket_id, max_value - min_value AS width,
           {gradient} AS gradient, min_value - {gradient} * min_id AS intercept
    FROM (SELECT * FROM segments QUALIFY max_id = min(max_id) OVER (PARTITION BY g, min_id)) s),
members AS (
    SELECT *, abs(gradient * id + intercept - value) AS difference
    FROM (SELECT *, unnest(generate_series(min_id, max_id)) AS id FROM leaves) JOIN points USING (g, id)),
buckets AS (
    SELECT * FROM leaves
    JOIN (SELECT g, bucket_id, sum(cnt)::BIGINT AS n FROM members GROUP BY ALL) USING (g, bucket_id))"""


def _scale_cte(name: str, coefficient: str) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT *, q AS quadratic_coefficient, (k * n) / nullif(q * width * width + width, 0) AS wanted,
           IF(wanted IS NULL OR min_scale_factor IS NULL, NULL, greatest(wanted, min_scale_factor)) AS scale_factor
    FROM (SELECT *, max(minimum_width) OVER (PARTITION BY g) AS k, min(min_value) OVER (PARTITION BY g) AS min_plaintext
          FROM (SELECT *, IF(intercept = 0, 0, gradient / (2 * intercept)) AS bend, {coefficient} AS q,
                       IF(q >= 0, 2, 2 / nullif(1 + q * (2 * width - 1), 0)) AS min_scale_factor,
                       min_scale_factor * (q * width * width + width) AS minimum_width
                FROM buckets)))"""


def flatten_cte(source: str) -> str:
    """Build the ``flat`` CTE: map each ``x`` in ``source`` to the flat space by traversing its bucket's prefix list."""
    return f"""walk AS (
    SELECT DISTINCT x, bucket_id, 0::BIGINT AS step, x AS r, x - pmin AS p, pmin AS f, pmin
    FROM (SELECT *, (SELECT min(min_value) FROM scaled) AS pmin FROM {source})
    UNION ALL
    SELECT x, w.bucket_id, step + 1, IF(r - width >= pmin, r - width, r), IF(p - width >= 0, p - width, p),
           IF(p - width >= 0, f + listed_z * (listed_q * width * width + width), f), pmin
    FROM walk w JOIN entries e ON e.bucket_id = step + 1 WHERE step < w.bucket_id),
flat AS MATERIALIZED (
    SELECT x, w.bucket_id, r AS remain, b.q, b.scale_factor AS z, f + b.scale_factor * (b.q * r * r + r) AS flat_value
    FROM (SELECT * FROM walk WHERE step = bucket_id) w JOIN scaled b ON r BETWEEN b.min_value AND b.max_value
    QUALIFY row_number() OVER (PARTITION BY x, w.bucket_id ORDER BY b.bucket_id) = 1)"""


def latest_key_cte(name: str, mode: str) -> str:
    """Build a CTE that selects the latest key of ``mode`` by ``valid_from``, with its value and code bounds."""
    return f"{name} AS (SELECT * FROM keys WHERE key_mode = '{mode}' ORDER BY valid_from DESC, key_id DESC LIMIT 1)"


def code_ranges_cte(keys_table: str) -> str:
    """Build the ``ranges`` CTE: each distinct request, clipped and encoded under each key in ``keys_table``."""
    return f"""clipped AS (
    SELECT r.*, key_id, greatest(low_value, least_value) AS low_end, least(high_value, greatest_value) AS high_end,
           coalesce(isnan(low_value) OR isnan(high_value), false) OR low_end > high_end AS is_empty
    FROM (SELECT DISTINCT * FROM range_requests) r, {keys_table}),
{encode_cte("low_ends", "clipped", "low_end")},
{encode_cte("high_ends", "clipped", "high_end")},
ranges AS MATERIALIZED (
    SELECT l.* EXCLUDE (code, bucket_no),
           IF(l.is_empty, NULL, l.code) AS low_code, IF(l.is_empty, NULL, h.code) AS high_code
    FROM low_ends l JOIN high_ends h USING (request_id, key_id))"""


COMPAT_THRESHOLD = "greatest(256, ceil(d / 200))"

AMOUNTS = parsed("numbers", "(SELECT *, 0 AS g FROM amounts)")
AMOUNT_BUCKETS = f"{AMOUNTS},\n{bucket_ctes('numbers')}"

MONOTONE_KEY = f"""{_scale_cte("rising", "IF(1 + 2 * bend * width <= 0, 0, bend)")},
monotone_key AS MATERIALIZED (
    SELECT *, min_plaintext + k * (c - n) AS min_encrypted_value, min_plaintext + k * c AS max_encrypted_value
    FROM (SELECT *, (sum(n) OVER (PARTITION BY g ORDER BY bucket_id))::BIGINT AS c FROM rising))"""

SCALED = _scale_cte("scaled", "bend")

ENTRIES = f"""{SCALED},
entries AS MATERIALIZED (
    SELECT a.*, b.bucket_id AS source_bucket_id, b.q AS listed_q, b.scale_factor AS listed_z
    FROM scaled a LEFT JOIN scaled b ON a.width BETWEEN b.min_value AND b.max_value
    QUALIFY row_number() OVER (PARTITION BY a.bucket_id ORDER BY b.bucket_id) = 1),
lists AS (
    SELECT b.bucket_id, e.bucket_id AS list_position, e.width AS listed_width,
           e.source_bucket_id, e.listed_q, e.listed_z
    FROM scaled b JOIN entries e ON e.bucket_id <= b.bucket_id)"""

FLAT_BOUNDS = f"""{ENTRIES},
{flatten_cte("(SELECT bucket_id, unnest([min_value, max_value]) AS x FROM scaled)")},
bounds AS MATERIALIZED (
    SELECT b.*, l.remain AS min_remain, h.remain AS max_remain,
           l.flat_value AS min_encrypted_value, h.flat_value AS max_encrypted_value,
           scale_factor * (b.q * min_value * min_value + min_value) AS min_predict,
           scale_factor * (b.q * max_value * max_value + max_value) AS max_predict,
           first(min_predict) OVER (ORDER BY b.bucket_id) AS flat_min_value
    FROM scaled b JOIN flat l ON l.bucket_id = b.bucket_id AND l.x = b.min_value
                  JOIN flat h ON h.bucket_id = b.bucket_id AND h.x = b.max_value)"""

FLAT_POINTS = f"""{ENTRIES},
placed AS MATERIALIZED (SELECT id, value AS x, min(bucket_id) AS bucket_id FROM members GROUP BY id, value),
{flatten_cte("placed")},
flat_points AS (
    SELECT id, x AS value, bucket_id, b.scale_factor * (b.q * x * x + x) AS predicted, remain, flat.q, z, flat_value
    FROM placed JOIN flat USING (x, bucket_id) JOIN scaled b USING (bucket_id))"""

KEYS = f"""keys AS MATERIALIZED (
    SELECT key_id, key_mode, valid_from, min(min_value) AS least_value, max(max_value) AS greatest_value,
           min(least(min_encrypted_value, max_encrypted_value)) AS least_code,
           max(greatest(min_encrypted_value, max_encrypted_value)) AS greatest_code, sum(built_rows)::BIGINT AS key_rows
    FROM issued_keys JOIN key_buckets USING (key_id) GROUP BY ALL),
monotone AS (SELECT * FROM keys WHERE key_mode = 'monotone'),
{latest_key_cte("current_key", "monotone")},
{latest_key_cte("compat_key", "compat")},
current_buckets AS (SELECT * FROM key_buckets SEMI JOIN current_key USING (key_id))"""

DECODABLE_ROWS = f"""readable AS MATERIALIZED (
    SELECT c.*, b.bucket_no, {decode_expr("c.code")} AS value
    FROM (SELECT * FROM coded_amounts SEMI JOIN monotone USING (key_id)) c
    JOIN key_buckets b ON b.key_id = c.key_id AND c.code BETWEEN b.min_encrypted_value AND b.max_encrypted_value
    QUALIFY row_number() OVER (PARTITION BY coded_id ORDER BY bucket_no) = 1)"""

MATCHES_REQUEST = """c.key_id = r.key_id AND c.code BETWEEN r.low_code AND r.high_code
    AND (r.account_id IS NULL OR r.account_id = c.account_id)"""

LATEST_CHANGES = parsed(
    "winners",
    """(SELECT *, change_kind = 'delete' AS deleted FROM amount_changes
        WHERE record_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1)""",
    "IF(deleted, NULL, value)",
)

_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"|[^,]*'


def _field_expr(position: int) -> str:
    raw = f"regexp_extract(line_text || ',,,,', '^(?:(?:{_FIELD_PATTERN}),){{{position}}}({_FIELD_PATTERN}),', 1)"
    return rf"""nullif(IF(starts_with({raw}, '"'), replace({raw}[2:-2], '\"', '"'), {raw}), '')"""


CSV_LINES = f"""fields AS (
    SELECT *, 0 AS g, {_field_expr(0)} AS ref, {_field_expr(1)} AS branch, {_field_expr(2)} AS value, {_field_expr(3)} AS remark,
           trim(line_text, ' ') = '' AS is_blank,
           bool_or(line_no = 1 AND strlen(line_text) = 23 AND lower(line_text) = 'ref,branch,value,remark')
               OVER (PARTITION BY file_id) AS header_ok
    FROM csv_lines),
{parsed("lines", "fields")},
data_lines AS (SELECT * FROM lines WHERE header_ok AND line_no > 1 AND NOT is_blank),
accepted AS (SELECT * FROM data_lines WHERE x IS NOT NULL)"""

CSV_BUCKETS = f"{CSV_LINES},\n{bucket_ctes('accepted', COMPAT_THRESHOLD)}"
