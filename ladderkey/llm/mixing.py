"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those with the lowest KL divergence from sampling
every document once are ``rate = min(max_copies, exp(tilt * size))``. The tilts solve a convex dual problem. Each word
count constraint covers one source, so the Hessian is diagonal and a Newton step for all sources is one aggregation
over a histogram of document sizes. No per-source data is collected, so the number of sources is unbounded.

Because the tilt is multiplied by document size, long documents are the first to be dropped when a source is
downsampled and the first to be repeated when it is upsampled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ladderkey.errors import UnusableInput
from ladderkey.llm import arrays
from ladderkey.llm.frames import wrap_docs, staged, unwrap_docs, utf8_bytes
from ladderkey.operators.scans import with_row_number, scan, total

# Documents with the same source and size are hashed into this many lots, so that thousands of them are not all
# rounded in the same direction. Each lot uses one bit of a 64-bit mask.
LOTS = 64
LOTS_PER_TASK = 500
NEWTON_STEPS = 200
TOLERANCE = 1e-10

_PLAN = "source_key long, size long, source_size long, target double, rate double, lots_rounded_up long"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document copy counts that split ``budget`` times the total word count across sources by ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Sources without a positive weight get a target of 0, and weights
    for duplicate sources are summed. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources by weight. Adds ``size`` (word count), ``source_size``, ``target``, ``rate``,
    ``copies`` (the rate rounded up or down) and ``taken`` (word count across all copies). The result depends only on
    the input rows and ``seed``.

    A null source is treated as a separate source, IDs may be null, and duplicate rows are counted individually. Null
    or blank text has size 0 and gets one copy, unless its source's target is 0. Long texts are counted and sampled
    without splitting, which needs task memory of about 30 times the text size. Existing columns with the output names
    are overwritten, and empty input produces empty output.
    """
    if budget < 0 or max_copies < 1:
        raise UnusableInput(
            "the budget cannot be negative, and a document may be taken at least once"
        )
    sized_docs = wrap_docs(docs).select(
        "doc",
        xxhash64("doc.source").alias("source_key"),
        arrow_udf(_word_counts, "long")(utf8_bytes("doc.text")).alias("size"),
        pmod(xxhash64(lit(seed), "doc.doc_id"), lit(LOTS)).alias("lot"),
    )
    join_keys = ["source_key", "size"]
    histogram = staged(sized_docs.groupBy(*join_keys, "lot").count()).frame
    tilts = solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, budget, max_copies),
        max_copies,
    )
    rates = histogram.join(tilts, "source_key").withColumn(
        "rate", tilted_rate(max_copies)
    )
    salted_rates = rates.withColumn(
        "part", expr(f"pmod(xxhash64(size), lots div {LOTS_PER_TASK} + 1)")
    )
    plan = staged(
        salted_rates.groupBy("source_key", "part").applyInArrow(_round_lots, _PLAN)
    )
    copies_expr = "floor(rate) + bit_get(lots_rounded_up, int(lot)) AS copies"
    mixed = sized_docs.join(plan.lookup, join_keys, "left").selectExpr(
        "*", copies_expr, "copies * size AS taken"
    )
    return unwrap_docs(
        mixed, "size", "source_size", "target", "rate", "copies", "taken"
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to its copy count from ``mix_sources``."""
    wrapped_docs = docs.select("doc_id", "text", "source", struct("*").alias("whole"))
    mixed = mix_sources(wrapped_docs, weights, budget, max_copies, seed)
    return mixed.select(inline(array_repeat("whole", col("copies").cast("int"))))


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    sources = docs.selectExpr("source", "source IS NULL AS is_null").distinct()
    numbered = with_row_number(sources, ["is_null", "source"], "place")
    weight = lit([float(weight) for weight in pattern])[
        expr(f"int(place % {len(pattern)})")
    ]
    return numbered.select("source", weight.alias("weight"))


def tilted_rate(max_copies: int) -> Column:
    """Return the sampling rate expression for a document's ``size`` and its source's ``tilt`` and ``target``."""
    is_capped = f"size > 0 AND tilt * size >= ln({max_copies})"
    return expr(
        f"CASE WHEN target = 0 THEN 0 WHEN {is_capped} THEN {max_copies} ELSE exp(tilt * size) END"
    )


def solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` and add it to ``targets`` (``source_key``, ``source_size``, ``target``).

    ``histogram`` holds the document ``count`` by ``source_key`` and ``size``. Each tilt is bracketed by ``low`` and
    ``high``. If the rate cap pushes a Newton step outside the bracket, the solver falls back to bisection.
    """
    tilts = targets.selectExpr(
        "*",
        "least(ln(try_divide(target, source_size)), 0D) AS low",
        f"ln({max_copies}) AS high",
        f"IF(target >= {max_copies} * source_size, high, 0D) AS tilt",
    )
    state_cols = tilts.columns
    expected_words = tilted_rate(max_copies) * col("size") * col("count")
    for _ in range(NEWTON_STEPS):
        derivatives = histogram.join(tilts, "source_key").groupBy(*state_cols)
        derivatives = derivatives.agg(
            (_deterministic_sum(expected_words) - col("target")).alias("gradient"),
            _deterministic_sum(
                expected_words * expr(f"IF(tilt * size <= ln({max_copies}), size, 0)")
            ).alias("curvature"),
        )
        bracketed = derivatives.selectExpr(
            *targets.columns,
            "IF(gradient > 0, low, tilt) AS low",
            "IF(gradient > 0, tilt, high) AS high",
            f"abs(gradient) <= {TOLERANCE} * target AS solved",
            "IF(solved, tilt, tilt - try_divide(gradient, curvature)) AS tilt",
        )
        bounded_tilt = expr(
            "IF(solved OR low < tilt AND tilt < high, tilt, (low + high) / 2)"
        )
        updated_tilts = staged(bracketed.withColumn("tilt", bounded_tilt))
        tilts = updated_tilts.lookup
        if updated_tilts.frame.filter("NOT solved").isEmpty():
            return tilts.select(*targets.columns, "tilt")
    raise UnusableInput(
        f"after {NEWTON_STEPS} Newton steps, the rates of some sources still miss their targets"
    )


def _deterministic_sum(terms: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and bit-identical across reruns."""
    return F.sum(terms.cast("decimal(38, 14)")).cast("double")


def _round_lots(lots: pa.Table) -> pa.Table:
    """Return one row per document size, with a bitmask of the lots that are rounded up."""
    lots = lots.sort_by([("size", "descending"), ("lot", "ascending")])
    sizes, counts, rates, lot_ids = (
        lots[name].to_numpy() for name in ("size", "count", "rate", "lot")
    )
    group_starts = arrays.run_bounds(sizes)[:-1]
    bitmasks = np.bitwise_or.reduceat(
        _round_up_flags(rates, sizes * counts) << lot_ids, group_starts
    )
    per_size = lots.select(
        ["source_key", "size", "source_size", "target", "rate"]
    ).take(group_starts)
    return per_size.append_column("lots_rounded_up", pa.array(bitmasks))


def _round_up_flags(rates: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return 1 for each rate that should be rounded up and 0 otherwise.

    The rounding error, in words, is carried forward to progressively shorter documents. Each rate is rounded in the
    direction that minimizes the error that later lots cannot correct, with ties broken by the smaller carried error.
    """
    fractions = rates % 1
    flags = np.zeros(len(rates), np.int64)
    carry = 0.0
    deficit = fractions @ words
    remaining = words[fractions > 0].sum()
    for i in np.flatnonzero(fractions):
        carry = carry + fractions[i] * words[i]
        remaining = remaining - words[i]
        overshoot = max(words[i] - deficit, 0)
        undershoot = max(deficit - remaining, 0)
        if overshoot < undershoot or (
            overshoot == undershoot and 2 * carry >= words[i]
        ):
            flags[i], carry, deficit = 1, carry - words[i], deficit - words[i]
    return flags


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, lot count and target word count.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all preceding sources are
    capped gives a lower bound on the words per unit of weight. The bound is exact for the first uncapped source.
    """
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    weight_sums = valid_weights.groupBy(xxhash64("source").alias("source_key")).agg(
        expr("double(sum(weight)) AS weight")
    )
    sizes = histogram.groupBy("source_key").agg(
        expr("sum(size * count) AS source_size"), expr("count(*) AS lots")
    )
    sources = staged(
        sizes.join(weight_sums, "source_key", "left").fillna({"weight": 0.0})
    )
    source_ratios = sources.frame.selectExpr(
        "*", "try_divide(source_size, weight) AS room", "true AS corpus"
    )
    running_totals = scan(
        source_ratios,
        ["room", "source_key"],
        before={
            "capped_size": total("IF(weight > 0, source_size, 0)"),
            "capped_weight": total("weight"),
        },
        overall={"all_size": total("source_size"), "all_weight": total("weight")},
        by=["corpus"],
        group_rows=sources.rows,
    )
    lower_bound = f"try_divide({float(budget)}D * all_size - {max_copies} * capped_size, all_weight - capped_weight)"
    words_per_weight = (
        running_totals.filter("weight > 0").agg(F.max(expr(lower_bound))).first()[0]
        or 0.0
    )
    target = least(
        col("source_size") * float(max_copies), col("weight") * words_per_weight
    )
    return sources.frame.select(
        "source_key", "source_size", "lots", target.alias("target")
    )


def _word_counts(texts: pa.Array) -> pa.Array:
    def count_words(chunk: arrays.RaggedArray) -> np.ndarray:
        return np.diff(np.searchsorted(arrays.word_bounds(chunk)[0], chunk.offsets))

    chunk_counts = [
        count_words(arrays.text_bytes(texts[row_slice]))
        for row_slice in arrays.chunk_slices(texts)
    ]
    return pa.chunked_array(chunk_counts, pa.int64()).combine_chunks()
