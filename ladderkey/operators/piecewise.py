"""Non-decreasing piecewise-linear functions and a minimal quantile encoder built on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderkey.operators.intervals import IntervalIndex
from ladderkey.operators.sketches import equi_depth_boundaries
from ladderkey.workspace import SizedFrame

LINE_SCHEMA = "x0 double, x1 double, y0 double, y1 double"


def lines_from_knots(xs: np.ndarray, ys: np.ndarray) -> pa.Table:
    """Build segments between consecutive knots, with constant extrapolation. Knots with equal ``x`` form a step."""
    segments = {
        "x0": np.r_[-np.inf, xs],
        "x1": np.r_[xs, np.inf],
        "y0": np.r_[ys[:1], ys],
        "y1": np.r_[ys, ys[-1:]],
    }
    return pa.table(segments).filter(segments["x0"] < segments["x1"])


def interpolate(
    df: DataFrame, segments: SizedFrame, x_col: str, output_col: str, by: list[str]
) -> DataFrame:
    """Add ``output_col`` by interpolating each group's segments at ``x_col``. Monotonicity holds despite rounding."""
    joined = IntervalIndex(segments, "x0", "x1", by).join(
        df, x_col, "line", "left", f"{x_col} > line.x0"
    )
    fraction_sql = (
        f"coalesce(try_divide({x_col} / 2 - line.x0 / 2, line.x1 / 2 - line.x0 / 2), 1)"
    )
    y_sql = f"IF(line.y0 = line.y1, line.y0, least(line.y0 + {fraction_sql} * (line.y1 - line.y0), line.y1))"
    return joined.withColumn(output_col, expr(y_sql)).drop("line")


@dataclass(frozen=True)
class QuantileEncoder:
    """Maps a value to its approximate percentile rank. The only parameters are ``knots``, evenly spaced quantiles."""

    knots: tuple[float, ...]

    @classmethod
    def fit(cls, numbers: DataFrame, num_knots: int = 64) -> QuantileEncoder:
        """Fit on the ``value`` column in one pass. The maximum code error is roughly ``1 / (num_knots - 1)``."""
        return cls(
            tuple(
                sorted(
                    row.cut_value
                    for row in equi_depth_boundaries(numbers, num_knots - 1).collect()
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantileEncoder:
        return cls(
            tuple(spark.read.schema("knots array<double>").parquet(path).first().knots)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model = pa.table({"knots": pa.array([self.knots], pa.list_(pa.float64()))})
        spark.createDataFrame(model).write.parquet(path, mode="overwrite")

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode ``value`` as a ``code`` column between 0 and 1, or null if the encoder was fitted on no values."""
        if not self.knots:
            return df.withColumn("code", expr("double(NULL)"))
        segments = lines_from_knots(
            np.array(self.knots), np.linspace(0, 1, len(self.knots))
        )
        return interpolate(
            df,
            SizedFrame(df.sparkSession.createDataFrame(segments), segments.num_rows),
            "value",
            "code",
            [],
        )
