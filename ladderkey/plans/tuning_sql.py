"""DuckDB reference SQL for the exact (non-approximate) queries in ``tuning``."""

from ladderkey.plans.shared_sql import AMOUNT_BUCKETS, AMOUNTS, bucket_ctes, query

BUCKET_FIT_ERRORS = query(
    """SELECT bucket_id, count(*) AS points, max(difference) AS max_difference, avg(difference) AS mean_difference,
              first(id ORDER BY difference DESC, id) AS worst_id
       FROM members GROUP BY bucket_id""",
    AMOUNT_BUCKETS,
)

FIT_BUCKET_LINES = query(
    """SELECT bucket_id, count(*) AS points, regr_slope(value, id) AS slope, avg(value) AS center_value,
              regr_r2(value, id) AS r_squared, any_value(gradient) AS end_point_gradient
       FROM members GROUP BY bucket_id""",
    AMOUNT_BUCKETS,
)

THRESHOLD_SWEEP = query(
    """SELECT g AS threshold, max(bucket_id) AS bucket_count, max(depth) AS depth, avg(difference) AS mean_difference,
              sum(IF(id = min_id AND bucket_id > 1, cnt, 0))::BIGINT AS boundary_rows
       FROM members GROUP BY g""",
    AMOUNTS,
    bucket_ctes("(SELECT x, unnest([64, 256, 1024, 4096]) AS g FROM numbers)", "g"),
)

TUNE_THRESHOLD = query(
    """SELECT budget, min(candidate) AS threshold, arg_min(leaf_count, candidate) AS bucket_count
       FROM (SELECT unnest([16, 128, 1024]) AS budget) JOIN outcomes ON leaf_count <= budget GROUP BY budget""",
    AMOUNTS,
    bucket_ctes("numbers", "2"),
    "sizes AS MATERIALIZED (SELECT max_id - min_id + 1 AS size, count(*) AS cnt FROM segments GROUP BY size)",
    """outcomes AS (
        SELECT size AS candidate,
               1 + coalesce((SELECT sum(cnt) FROM sizes WHERE size > s.size), 0)::BIGINT AS leaf_count
        FROM sizes s)""",
)

BUCKETIZE_BY_ERROR = query(
    """SELECT bucket_id, min_id, max_id, min_value, max_value,
              max(IF(id > min_id AND id < max_id, difference, 0)) AS max_difference
       FROM members GROUP BY ALL""",
    AMOUNTS,
    bucket_ctes("numbers", "2", tolerance="5"),
)

MERGE_SMALL_BUCKETS = query(
    """SELECT row_number() OVER (ORDER BY opened_at) AS bucket_id, opened_at AS min_id, max(max_id) AS max_id,
              min(min_value) AS min_value, max(max_value) AS max_value, count(*) AS merged_buckets
       FROM grouped JOIN leaves USING (bucket_id) GROUP BY opened_at""",
    AMOUNT_BUCKETS,
    """grouped AS (
        SELECT bucket_id, min_id AS opened_at FROM leaves WHERE bucket_id = 1
        UNION ALL
        SELECT b.bucket_id, IF(b.max_id - opened_at + 1 <= 256, opened_at, b.min_id)
        FROM grouped JOIN leaves b ON b.bucket_id = grouped.bucket_id + 1)""",
)
