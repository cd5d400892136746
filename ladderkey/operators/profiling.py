"""Profile and validate raw columns before building keys from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count_if, expr, lit, when

from ladderkey.functions.formulas import is_non_monotonic
from ladderkey.functions.numbers import is_finite, with_number
from ladderkey.operators.curve import build_curves
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scaling import scale_buckets
from ladderkey.operators.splitting import split_columns
from ladderkey.workspace import SizedFrame, materialize, materialize_with_count


def profile_text(df: DataFrame, by: str, record: str) -> DataFrame:
    """Profile the string column ``value`` per ``by`` and ``kind``: rows, records, distinct strings and finite values.

    Multiple distinct counts in one aggregation would make each task hold a wide entry for every record, string and
    number it reads. Records and strings are therefore counted separately, and numbers are counted from the
    distinct strings.
    """
    record_counts = (
        _with_kind(df)
        .groupBy(by, "kind")
        .agg(expr(f"count(DISTINCT {record}) AS records"))
    )
    string_counts = _with_kind(count_by(df, by, "value"))
    number_counts = string_counts.groupBy(by, "kind", "finite").agg(
        expr("sum(cnt) AS cnt"), expr("count(value) AS spellings")
    )
    agg_exprs = (
        "sum(cnt) AS row_count",
        "sum(records) AS records",
        "sum(spellings) AS spellings",
        "nullif(count(finite), 0) AS distinct_values",
        "min(finite) AS min_value",
        "max(finite) AS max_value",
    )
    return (
        union_by_name(number_counts, record_counts)
        .groupBy(by, "kind")
        .agg(*map(expr, agg_exprs))
    )


def _with_kind(df: DataFrame) -> DataFrame:
    """Classify the string column ``value`` as ``kind`` and add ``finite``, the parsed number or null if not finite."""
    parsed = with_number(df, "value", "number", infinite=True)
    parsed = parsed.withColumn(
        "finite", expr(f"IF({is_finite('number')}, number, NULL)")
    )
    kind_sql = r"""CASE WHEN finite IS NOT NULL THEN 'finite'
                    WHEN number IS NOT NULL THEN 'infinite'
                    WHEN value RLIKE r'[^\x00-\x20]' THEN 'not_number' ELSE 'missing' END"""
    return parsed.withColumn("kind", expr(kind_sql))


def count_dataset_values(entries: DataFrame) -> DataFrame:
    """Count rows per ``dataset_id`` and parsed ``value``. Infinities are kept and non-numeric text becomes null."""
    return count_by(
        with_number(entries.filter("dataset_id IS NOT NULL"), infinite=True),
        "dataset_id",
        "value",
    )


def validate_datasets(datasets: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Return each dataset's summary statistics and ``status``: ``ready``, ``bad_threshold`` or ``too_few_values``.

    ``fingerprint`` changes whenever the dataset's key would change.
    """
    dataset_stats = (
        value_counts.withColumn(
            "finite", expr(f"IF({is_finite('value')}, value, NULL)")
        )
        .groupBy("dataset_id")
        .agg(
            expr("sum(cnt) AS entries"),
            expr("sum(IF(finite IS NULL, 0, cnt)) AS finite_rows"),
            expr(
                "sum(IF(finite IS NULL AND value IS NOT NULL, cnt, 0)) AS infinite_rows"
            ),
            expr("count(finite) AS distinct_values"),
            expr("min(finite) AS min_value"),
            expr("max(finite) AS max_value"),
            expr(
                "bit_xor(IF(finite IS NULL, 0, xxhash64(finite, cnt))) AS fingerprint"
            ),
        )
    )
    status_sql = """CASE WHEN threshold IS NULL OR threshold < 2 THEN 'bad_threshold'
                     WHEN distinct_values < 2 THEN 'too_few_values' ELSE 'ready' END"""
    return (
        datasets.select("dataset_id", "threshold")
        .join(dataset_stats, "dataset_id", "left")
        .fillna(0, ["entries", "finite_rows", "infinite_rows", "distinct_values"])
        .withColumns(
            {
                "status": expr(status_sql),
                "fingerprint": expr("xxhash64(fingerprint, threshold)"),
            }
        )
    )


class Datasets:
    """Multiple columns in one long-format table (``dataset_id``, ``value``), each with its own ``threshold``."""

    def __init__(self, datasets: DataFrame, entries: DataFrame):
        self._counts = materialize(count_dataset_values(entries))
        self.statuses, self.count = materialize_with_count(
            validate_datasets(datasets, self._counts)
        )

    def ready(self) -> DataFrame:
        """Return the status rows of datasets for which a key can be built."""
        return self.statuses.filter("status = 'ready'")

    def buckets(self, selected: DataFrame) -> SizedFrame:
        """Split the ``selected`` ready datasets into buckets in one run, using ``dataset_id`` as ``column_id``."""
        thresholds = SizedFrame(
            selected.selectExpr("dataset_id AS column_id", "threshold"), self.count
        )
        value_counts = self._counts.filter(is_finite("value")).withColumnRenamed(
            "dataset_id", "column_id"
        )
        curves = build_curves(
            join_sized(value_counts, thresholds, ["column_id"], "left_semi")
        )
        return split_columns(curves, thresholds).leaves()

    def compat_faults(self) -> DataFrame:
        """Count the buckets that fail each compat formula check per ready dataset, and flag if a key can be built.

        Counts are null for a dataset whose splitting overflows, since it has no buckets to check.
        """
        scaled = scale_buckets(self.buckets(self.ready())).frame.withColumnRenamed(
            "column_id", "dataset_id"
        )
        max_values = SizedFrame(
            self.statuses.selectExpr("dataset_id", "max_value AS max_plaintext"),
            self.count,
        )
        conditions = {
            "bucket_count": lit(True),
            "failed_lookups": expr("width NOT BETWEEN min_plaintext AND max_plaintext"),
            "null_scales": expr("scale_factor IS NULL"),
            "negative_scales": expr("scale_factor < 0"),
            "falling_curves": is_non_monotonic("quadratic_coefficient", "width"),
        }
        agg_exprs = [
            when(~bool_or("overflows"), count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        fault_counts = (
            scaled.join(broadcast_if_small(max_values), "dataset_id")
            .groupBy("dataset_id")
            .agg(*agg_exprs)
        )
        return fault_counts.withColumn(
            "buildable", expr("failed_lookups <=> 0 AND null_scales <=> 0")
        )
