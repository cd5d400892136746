from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf

from ladderkey.llm import benchmark_index, decontamination, frames, symbols
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def distance_within(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_token != text_token),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    distance, end = symbols.substring_edit_distance(pattern, text)
    assert (
        distance
        == distance_within(pattern, text)
        == distance_within(pattern, text[:end])
    )
    assert not end or distance_within(pattern, text[: end - 1]) > distance


def test_recall_and_precision_against_brute_force(spark):
    rng = random.Random(0)
    items = [
        random_words(rng, length, vocabulary=60) for length in (5, 10, 15, 15, 32, 60)
    ]
    texts = []
    for item in items * 40:
        edited_item = apply_random_edits(
            rng, item, rng.choice([0, len(item) // 5, len(item) // 5, len(item) // 3])
        )
        texts.append(
            random_words(rng, rng.choice([0, 15]), 60)
            + edited_item
            + random_words(rng, rng.choice([0, 15]), 60)
        )
    ground_truth = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := distance_within(item, text)) <= len(item) // 5
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    matches = decontamination.find_benchmark_items(docs_df, benchmark_df).collect()
    assert all(ground_truth[row.doc_id, row.item_id] == row.edits for row in matches)
    assert len(matches) >= 0.98 * len(ground_truth) > 150
    assert sum(row.edits == 0 for row in matches) == list(ground_truth.values()).count(
        0
    )


def test_handles_edge_case_rows(spark):
    # Synthetic benchmark question.
    item = "Which Straße leads from the old mill to the harbour?"
    long_text = " ".join(random_words(random.Random(0), 50_000))
    contaminated = [
        (1, item.upper().replace(" ", "!!\n")),
        (None, item),
        (2, f"{long_text} {item}"),
        (3, item),
        (3, item),
    ]
    fragments = [(4, "Which Straße leads from the"), (5, "old mill to the harbour?")]
    clean = [
        *fragments,
        (3, "same id"),
        (6, None),
        (7, ""),
        (None, None),
        (8, long_text),
        (9, "yes"),
        (9, "yes"),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = benchmark(spark, [(None, item), (1, None), (2, ""), (3, "yes")])

    retained_rows = decontamination.drop_contaminated(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in retained_rows) == Counter(clean)
    assert_columns_preserved(retained_rows)
    matches = decontamination.find_benchmark_items(docs_df, benchmark_df).collect()
    expected = [
        (doc_id, None, 0, 50_010 if doc_id == 2 else 10, 10)
        for doc_id, _ in contaminated
    ] + [(9, 3, 0, 1, 1)] * 2
    assert Counter(map(tuple, matches)) == Counter(expected)


def test_matches_items_with_few_words_at_character_level(spark):
    # Synthetic benchmark questions and documents.
    items = [
        "从老磨坊到港口要走哪一条路？",
        "古い水車小屋から港へ行く道はどれですか",
        "ถนนสายใดไปจากโรงสีเก่าถึงท่าเรือ",
        "甲有三个苹果,乙有五个梨,丙有两个桃,一共有几个水果",
        "GATTACAGGCTTAACCGTAGCATCGGA",
    ]
    contaminated = [
        (i, f"two words 请问{item.lower()}谢谢 more") for i, item in enumerate(items)
    ]
    contaminated += [(10, "请问从老磨坊，到海港口要走\n哪一条路")]
    clean = [
        (11, "从老磨坊到港"),
        (12, "口要走哪一条路"),
        (13, "是的"),
        (14, None),
        (15, ""),
        (16, "สวัสดี"),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = benchmark(spark, list(enumerate([*items, "是的", "สวัสดี"])))

    matches = decontamination.find_benchmark_items(docs_df, benchmark_df).collect()
    expected_exact = [(i, i, 0, 6 if i == 3 else 3) for i in range(len(items))]
    assert sorted(row[:4] for row in matches) == [
        *expected_exact,
        (10, 0, 1, 2),
        (13, 5, 0, 1),
        (16, 6, 0, 1),
    ]
    retained_rows = decontamination.drop_contaminated(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in retained_rows) == Counter(clean)
    word_and_char_matches = decontamination.find_benchmark_items(
        documents(spark, [(1, items[3])]), benchmark_df
    ).collect()
    assert list(map(tuple, word_and_char_matches)) == [(1, 3, 0, 4, 13)]


def test_edited_items_without_spaces_against_brute_force(spark):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + offset) for offset in range(60)]
    # Synthetic strings of Chinese characters.
    items = [rng.choices(alphabet, k=length) for length in (10, 25, 70)]
    texts = []
    for item in items * 40:
        edited_item = apply_random_edits(
            rng, item, rng.choice([0, len(item) // 5, len(item) // 5, len(item) // 3])
        )
        texts.append(
            "".join(
                symbol[0]
                for symbol in rng.choices(alphabet, k=9)
                + edited_item
                + rng.choices(alphabet, k=9)
            )
        )
    ground_truth = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := distance_within(item, text)) <= len(item) // 5
    }
    benchmark_df = benchmark(spark, list(enumerate(map("".join, items))))
    matches = decontamination.find_benchmark_items(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    assert all(ground_truth[row.doc_id, row.item_id] == row.edits for row in matches)
    assert len(matches) >= 0.98 * len(ground_truth) > 80


def collect_benchmark_matches(spark, texts, items):
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    return decontamination.find_benchmark_items(docs_df, benchmark_df).collect()


def test_recall_across_edit_and_match_positions(spark):
    rng, samples = random.Random(1), []
    items = [
        random_words(rng, length)
        for length in [5, 9, 10, 15, 20, 30, 35, 45, 59, 60, 65, 130] * 25
    ]
    for item_id, item in enumerate(items):
        num_edits = len(item) // 5
        layouts = {
            i: range(i * (len(item) - num_edits) // 3, len(item))[:num_edits]
            for i in range(4)
        }
        for layout, edit_positions in (
            layouts | {"spread": range(2, 5 * num_edits, 5)}
        ).items():
            for replacement_length in range(3):
                edited_item = list(item)
                for pos in reversed(edit_positions):
                    edited_item[pos : pos + 1] = [
                        f"x{rng.random():.8f}"[3:],
                        item[pos],
                    ][:replacement_length]
                for placement, text in (
                    ("start", edited_item + random_words(rng, 9)),
                    ("end", random_words(rng, 9) + edited_item),
                    ("all", edited_item),
                ):
                    samples.append(
                        (
                            item_id,
                            text,
                            [(layout, replacement_length, placement), len(item)],
                        )
                    )
    matches = {
        (row.doc_id, row.item_id)
        for row in collect_benchmark_matches(
            spark, [text for _, text, _ in samples], items
        )
    }
    assert matches <= {
        (doc_id, item_id) for doc_id, (item_id, *_) in enumerate(samples)
    }
    sample_counts = Counter(case for *_, cases in samples for case in cases)
    match_counts = Counter(case for doc_id, _ in matches for case in samples[doc_id][2])
    assert {
        case: match_counts[case] / count
        for case, count in sample_counts.items()
        if match_counts[case] < 0.99 * count
    } == {}


def test_short_items_match_exactly_and_min_length_is_configurable(spark):
    # Synthetic benchmark items.
    benchmark_df = benchmark(
        spark, [(1, "Who wrote Hamlet?"), (2, "not sure"), (3, "Yes."), (4, "?!")]
    )
    docs_df = documents(
        spark,
        [
            (1, "so WHO wrote Hamlet"),
            (2, "not sure"),
            (3, "oh, yes"),
            (4, "who wrote eyes, not"),
        ],
    )
    matches = decontamination.find_benchmark_items(docs_df, benchmark_df).collect()
    assert sorted(map(tuple, matches)) == [
        (1, 1, 0, 4, 3),
        (2, 2, 0, 2, 2),
        (3, 3, 0, 2, 1),
    ]
    for settings, expected in (({}, [2, 3, 4]), ({"least_length": 1}, [4])):
        retained_rows = decontamination.drop_contaminated(
            docs_df, benchmark_df, **settings
        ).collect()
        assert sorted(row.doc_id for row in retained_rows) == expected


def test_very_long_item_is_matched_in_full_within_time_limit(spark):
    rng = random.Random(2)
    start_time = time.monotonic()
    item = random_words(rng, 5000)
    edited_item = [word if pos % 5 else "changed" for pos, word in enumerate(item)]
    texts = [
        random_words(rng, 3000) + item,
        item[1000:],
        edited_item,
        item[1001:],
        [*edited_item[:-1], "too"],
        item[:64],
    ]
    matches = collect_benchmark_matches(spark, texts, [item])
    assert sorted(row[:4] for row in matches) == [
        (0, 0, 0, 8000),
        (1, 0, 1000, 4000),
        (2, 0, 1000, 5000),
    ]
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("item_count", [3, 3000])
def test_scans_documents_once_even_if_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch, item_count
):
    monkeypatch.setattr(frames, "LOOKUP_ROWS", 1000)
    monkeypatch.setattr(benchmark_index, "MOST_SLOTS", 1024)
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [random_words(rng, rng.randrange(10, 40)) for _ in range(item_count)]
    texts = [
        random_words(rng, 30)
        + (apply_random_edits(rng, items[doc_id % 3], 1) if doc_id < 12 else [])
        for doc_id in range(20)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    docs_df = docs_df.withColumn(
        "text",
        arrow_udf(lambda batch: rows_read.add(len(batch)) or batch, "string")("text"),
    )
    matches_df = decontamination.find_benchmark_items(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (doc_id, doc_id % 3) for doc_id in range(12)
    ]
    assert rows_read.value == len(texts)


def test_empty_tables(spark):
    text = "one two three four five"
    assert (
        decontamination.drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, text)]), benchmark(spark, [])
        ).count()
        == 1
    )
