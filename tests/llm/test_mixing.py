from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ladderkey.errors import UnusableInput
from ladderkey.llm import mixing
from tests.llm.corpora import assert_columns_preserved, documents

SCHEMA = "doc_id long, text string, source string"


def reference_mixture_targets(sizes, weights, budget, cap):
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: cap * sizes[source]
            for source in uncapped
            if shares[source] > cap * sizes[source]
        }
        targets |= capped or shares
        remaining, uncapped = remaining - sum(capped.values()), uncapped - set(targets)
    return targets


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["Z", "a", "a", "é", "～", "～", "😀", "😀", None, None, ""]
    rows = [
        (doc_id, "w\t" * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [(doc_id, "a copy " * 25, "hot") for doc_id in range(2000, 2800)]
    edge_cases = [
        (None, "no id", "a"),
        (3000, None, "a"),
        (3001, " ", "blank"),
        (3002, "w " * 20_000, "Z"),
    ]
    return [*rows, *edge_cases, rows[0], rows[0]]


def test_targets_rates_and_copies(spark):
    rows = make_skewed_rows()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mixture_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )

    docs = documents(spark, rows, SCHEMA)
    weights = mixing.repeating_weights(docs, (3, 1, 2))
    mixed = mixing.mix_sources(docs, weights, 1.5, 2).collect()
    assert len(mixed) == len(rows)
    assert_columns_preserved(mixed, "size")
    assert all(
        row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in mixed
    )
    assert all(
        row.taken == row.copies * row["size"] <= 2 * row["size"] for row in mixed
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row["size"] for row in source_rows) == pytest.approx(
            target
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)

    resampled = mixing.build_mixed_corpus(
        documents(spark, rows[::-1], SCHEMA), weights, 1.5, 2
    ).collect()
    assert Counter(row.doc_id for row in resampled) == Counter(
        row.doc_id for row in mixed for _ in range(row.copies)
    )
    assert_columns_preserved(resampled)


def test_exponentially_tilted_rates_meet_target(spark):
    sizes = np.array([1, 2, 50, 700, 20_000])
    counts = np.array([9, 1, 400, 30, 2])
    total_words = int(sizes @ counts)
    ratios = [1e-6, 0.3, 1.0, 1.2, 1.999999]
    keys = np.arange(len(ratios))
    histogram = pa.table(
        {
            "source_key": keys.repeat(5),
            "size": np.tile(sizes, 5),
            "count": np.tile(counts, 5),
        }
    )
    targets = pa.table(
        {
            "source_key": keys,
            "source_size": [total_words] * 5,
            "target": np.multiply(ratios, total_words),
        }
    )
    histogram, targets = (
        spark.createDataFrame(table).coalesce(1) for table in (histogram, targets)
    )
    tilts_df = histogram.join(
        mixing.solve_tilts(histogram, targets, 2), "source_key"
    ).orderBy("source_key", "size")
    for ratio, rates in zip(
        ratios, np.reshape(tilts_df.select(mixing.tilted_rate(2)).collect(), (5, 5))
    ):
        assert rates @ (sizes * counts) == pytest.approx(ratio * total_words, rel=1e-9)
        assert rates == pytest.approx(
            np.exp(np.minimum(np.log(rates[0]) * sizes, np.log(2)))
        )


def test_long_document_is_rounded_so_shorter_documents_can_offset_the_error():
    word_counts = np.array([1000, 400, 300, 100])
    assert (
        mixing._round_up_flags(np.array([0.38, 0.9, 0.9, 0.9]), word_counts)
        @ word_counts
        == 1100
    )


def test_unweighted_sources_get_zero_copies_and_cap_is_enforced(spark):
    docs = documents(
        spark,
        [(1, "a b", "wanted"), (2, "c d e f g h", "unlisted"), (3, "i", "refused")],
        SCHEMA,
    )
    weights = [("wanted", 1.0), ("refused", None), ("absent", 5.0)]
    mixed = mixing.mix_sources(
        docs, spark.createDataFrame(weights, "source string, weight double")
    )
    assert sorted((row.doc_id, row.copies) for row in mixed.collect()) == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_empty_table(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        mixing.build_mixed_corpus(docs, mixing.repeating_weights(docs, [1])).collect()
        == []
    )


def test_raises_when_rates_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NEWTON_STEPS", 1)
    docs = documents(spark, [(1, "a b", "only"), (2, "c d e f g h", "only")], SCHEMA)
    with pytest.raises(UnusableInput, match="still miss their targets"):
        mixing.mix_sources(docs, mixing.repeating_weights(docs, [1]), 1.5)
