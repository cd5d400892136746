"""Read and write the compat key file: a single 20-column CSV file with a header and one row per bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.errors import InvalidKeyError
from ladderkey.functions.numbers import is_finite
from ladderkey.operators.codec import CODE_BOUNDS, VALUE_BOUNDS, Key
from ladderkey.operators.scans import ROW_COUNT, max_aggregate, scan
from ladderkey.sources.files import overwrite_writer
from ladderkey.workspace import materialize_with_count

# Per-bucket fields serialized into listBucketValue, in file order.
PACKED_FIELDS = (
    "min_id",
    "max_id",
    "min_value",
    "max_value",
    "width",
    "quadratic_coefficient",
    "scale_factor",
    "minimum_width",
    "k",
    "n",
    "bucket_id",
)

# Key file schema, in file order: (header name, internal column name, data type).
KEY_FILE_COLUMNS = (
    ("bucketId", "bucket_id", "long"),
    ("listWidth", "listed_widths", "string"),
    ("minId", "min_id", "long"),
    ("maxId", "max_id", "long"),
    ("minValue", "min_value", "double"),
    ("maxValue", "max_value", "double"),
    ("width", "width", "double"),
    ("quadraticCoefficient", "quadratic_coefficient", "double"),
    ("ScaleFactor", "scale_factor", "double"),
    ("listBucketValue", "packed_buckets", "string"),
    ("listQuadraticCoefficient", "listed_qs", "string"),
    ("listScaleFactor", "listed_zs", "string"),
    ("minRemainListValue", "min_remainder", "string"),
    ("maxRemainListValue", "max_remainder", "string"),
    ("minEncryptedValue", "min_encrypted_value", "double"),
    ("maxEncryptedValue", "max_encrypted_value", "double"),
    ("minPredict", "min_predict", "double"),
    ("maxPredict", "max_predict", "double"),
    ("minPlaintext", "min_plaintext", "double"),
    ("flatMinValue", "flat_min_value", "double"),
)
KEY_FILE_HEADER = ",".join(header for header, _, _ in KEY_FILE_COLUMNS)

PACKED_BUCKET = (
    f"concat_ws(',', {', '.join(f'string({field})' for field in PACKED_FIELDS)})"
)


def key_file_rows(bounds_df: DataFrame) -> DataFrame:
    """Convert a compat key's flattened bounds to the key file schema, with lists as comma-separated strings."""

    def build_list_expr(item_expr: str, frame_end: str = "CURRENT ROW") -> str:
        window_spec = f"PARTITION BY column_id ORDER BY bucket_id ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return (
            f"array_join(collect_list(string({item_expr})) OVER ({window_spec}), ',')"
        )

    def build_remainder_expr(column: str) -> str:
        return f"array_join(array({column}.remain, {column}.q, {column}.z), ',')"

    string_exprs = {
        "listed_widths": build_list_expr("width"),
        "listed_qs": build_list_expr("listed_q"),
        "listed_zs": build_list_expr("listed_z"),
        "packed_buckets": build_list_expr(
            PACKED_BUCKET, frame_end="UNBOUNDED FOLLOWING"
        ),
        "min_remainder": build_remainder_expr("min_remainder"),
        "max_remainder": build_remainder_expr("max_remainder"),
    }
    return bounds_df.selectExpr(
        *[
            f"{string_exprs.get(name, name)} AS {name}"
            for _, name, _ in KEY_FILE_COLUMNS
        ]
    )


def write_key_file(bounds_df: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with the key file.

    The format requires a single file, so one task writes it. Buckets are coalesced to one partition before
    the large list columns are built, so those columns are never shuffled.
    """
    key_df = (
        key_file_rows(bounds_df.coalesce(1))
        .coalesce(1)
        .sortWithinPartitions("bucket_id")
    )
    overwrite_writer(key_df.toDF(*KEY_FILE_HEADER.split(","))).option(
        "maxRecordsPerFile", 0
    ).csv(path, header=True)


def read_key_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the key file with its schema, leaving lists as strings. Raises unless the 20 columns match exactly."""
    first_line = spark.read.text(path).first()
    if first_line is None or first_line.value.lower() != KEY_FILE_HEADER.lower():
        raise InvalidKeyError(
            f"{path} is no key file: its columns must be {KEY_FILE_HEADER}"
        )
    schema = ", ".join(
        f"{header} {data_type}" for header, _, data_type in KEY_FILE_COLUMNS
    )
    key_df = spark.read.csv(path, schema, header=True, enforceSchema=False)
    return key_df.toDF(*[name for _, name, _ in KEY_FILE_COLUMNS])


def load_key(spark: SparkSession, path: str) -> Key:
    """Load and validate a key file for encoding. Raises if a bound is missing or the value ranges are not contiguous."""
    bound_columns = [*VALUE_BOUNDS, *CODE_BOUNDS]
    buckets = materialize_with_count(
        read_key_file(spark, path).selectExpr(
            "0L AS column_id", "bucket_id", *bound_columns
        )
    )
    prefix_aggregates = {"earlier": ROW_COUNT, "reached": max_aggregate("max_value")}
    scanned_df = scan(
        buckets.frame,
        ["bucket_id"],
        prefix_aggregates,
        by=["column_id"],
        group_rows=buckets.rows,
    )
    is_valid = " AND ".join(
        [
            "bucket_id = earlier + 1",
            "min_value = coalesce(reached, min_value)",
            "min_value < max_value",
        ]
        + [is_finite(column) for column in bound_columns]
    )
    first_invalid_id = scanned_df.selectExpr(
        f"IF(count(*) = 0, 1, min(IF({is_valid}, NULL, earlier + 1)))"
    ).first()[0]
    if first_invalid_id is not None:
        raise InvalidKeyError(
            f"bucket {first_invalid_id} of {path} is missing, lacks a bound or leaves a gap"
        )
    return Key(buckets)
