"""Read and write member files: CSV files of every bucket's points, used to resume an interrupted key build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderkey.errors import InvalidKeyError
from ladderkey.operators.scans import ROW_COUNT, max_aggregate, scan
from ladderkey.operators.splitting import SplitTree
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
)

# Member file schema, in file order: (header name, internal column name, data type).
MEMBER_COLUMNS = (
    ("id", "id", "long"),
    ("value", "value", "double"),
    ("gradient", "gradient", "double"),
    ("intercept", "intercept", "double"),
    ("minId", "min_id", "long"),
    ("maxId", "max_id", "long"),
    ("minValue", "min_value", "double"),
    ("maxValue", "max_value", "double"),
    ("width", "width", "double"),
)
BUCKET_COLUMNS = [name for _, name, _ in MEMBER_COLUMNS[2:]]


def write_members(tree: SplitTree, path: str, mode: str = "overwrite") -> None:
    """Write one row per (bucket, point) pair. A shared boundary point appears in both of its buckets."""
    members_df = tree.members(tree.leaves())
    rename_exprs = [f"{name} AS {header}" for header, name, _ in MEMBER_COLUMNS]
    members_df.selectExpr(*rename_exprs).write.csv(path, mode, header=True)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read all member files into one DataFrame. A mismatched header or malformed line fails the read."""
    schema = ", ".join(
        f"{header} {data_type}" for header, _, data_type in MEMBER_COLUMNS
    )
    members_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return members_df.toDF(*[name for _, name, _ in MEMBER_COLUMNS])


def recover_buckets(members_df: DataFrame) -> SizedFrame:
    """Recover the distinct buckets with their ``bucket_id`` and ``members`` count, ignoring duplicate appends.

    Raises unless every bucket has all of its members and starts where the previous bucket ends.
    """
    buckets_df = members_df.groupBy(*BUCKET_COLUMNS).agg(
        expr("count(DISTINCT id) AS members"),
        expr("every(id BETWEEN min_id AND max_id) AS inside"),
    )
    buckets_df, num_buckets = materialize_with_count(
        buckets_df.withColumn("column_id", expr("0L"))
    )
    if not num_buckets:
        raise InvalidKeyError("the member folder holds no buckets")
    prefix_aggregates = {
        "earlier": ROW_COUNT,
        "reached_id": max_aggregate("max_id"),
        "reached_value": max_aggregate("max_value"),
    }
    scanned_df = scan(
        buckets_df,
        ["min_id", "max_id"],
        prefix_aggregates,
        by=["column_id"],
        group_rows=num_buckets,
    )
    is_complete = "inside AND members = max_id - min_id + 1"
    is_contiguous = "min_id = coalesce(reached_id, 0) AND min_value = coalesce(reached_value, min_value)"
    scanned_df, first_invalid_ids = materialize_with_metrics(
        scanned_df.withColumn("bucket_id", expr("earlier + 1")),
        incomplete=f"min(IF({is_complete}, NULL, bucket_id))",
        detached=f"min(IF({is_contiguous}, NULL, bucket_id))",
    )
    if first_invalid_ids["incomplete"] is not None:
        raise InvalidKeyError(
            f"bucket {first_invalid_ids['incomplete']} of the member folder lacks members"
        )
    if first_invalid_ids["detached"] is not None:
        raise InvalidKeyError(
            f"there is a gap or an overlap before bucket {first_invalid_ids['detached']} of the member folder"
        )
    return SizedFrame(
        scanned_df.select("column_id", "bucket_id", *BUCKET_COLUMNS, "members"),
        num_buckets,
    )
