from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from ladderkey.llm import subword_model, toxicity
from tests.llm.corpora import assert_columns_preserved, documents, random_words

# Nonsense words used as synthetic insults.
INSULTS = "blorptangle", "snarfwidget"


def make_labelled_rows(rng, count, insults=INSULTS):
    for doc_id in range(count):
        words = random_words(rng, rng.randrange(30, 120))
        is_toxic = doc_id % 5 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        yield doc_id, " ".join(words), int(is_toxic)


def to_arrays(rows):
    _, texts, labels = zip(*rows)
    return pa.array(texts).cast(pa.binary()), np.array(labels)


@pytest.fixture(scope="module")
def model():
    return subword_model.train(
        *to_arrays(make_labelled_rows(random.Random(0), 300)), np.ones(300)
    )


@pytest.mark.parametrize(
    "insults", [INSULTS, ("BLORPTANGEL!", "snarfwidgetz", "bloorptangle")]
)
def test_classifies_held_out_texts_and_unseen_misspellings(model, insults):
    texts, labels = to_arrays(make_labelled_rows(random.Random(1), 300, insults))
    assert np.mean((model.predict(texts) >= toxicity.THRESHOLD) == labels) >= 0.97


def test_batch_scores_match_individual_scores(model):
    texts, _ = to_arrays(make_labelled_rows(random.Random(2), 20))
    assert model.predict(texts).tolist() == [
        model.predict(texts[i : i + 1])[0] for i in range(20)
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = " ".join(random_words(random.Random(3), 30_000))
    toxic = [
        (None, "you blorptangle"),
        (1, "snarfwidget"),
        (1, "snarfwidget"),
        (2, long_text + " blorptangle" * 1500),
    ]
    clean = [
        (3, None),
        (4, ""),
        (None, None),
        (5, long_text),
        (1, "same id"),
        (6, "w1"),
        (6, "w1"),
    ]
    scored = toxicity.score_toxicity(documents(spark, toxic + clean), model).collect()
    assert Counter(
        (row.doc_id, row.text) for row in scored if row.predicted
    ) == Counter(toxic)
    assert len(scored) == len(toxic + clean) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert_columns_preserved(scored, "score")
    filtered = toxicity.drop_toxic(documents(spark, toxic + clean), model).collect()
    assert Counter((row.doc_id, row.text) for row in filtered) == Counter(clean)
    assert_columns_preserved(filtered)


def collect_training_sample(
    docs_df, labels_df, rows_per_label, bytes_per_label=toxicity.BYTES_PER_LABEL
):
    sample = toxicity.training_sample(
        docs_df, labels_df, rows_per_label, bytes_per_label
    ).frame.toArrow()
    return sample["text"], sample["label"].to_pylist(), sample["importance"].to_pylist()


def test_training_sample_is_capped_and_importance_weighted(spark):
    rows = [
        (doc_id, str(doc_id).zfill(99 if doc_id < 20 else 9))
        for doc_id in [*range(100), 0, 0]
    ] + [(None, "x")]
    doc_labels = [(doc_id, int(doc_id < 20)) for doc_id in range(100)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (777, 1),
    ]
    doc_labels = spark.createDataFrame(doc_labels, "doc_id long, toxic int")
    texts, labels, importance = collect_training_sample(
        documents(spark, rows), doc_labels, 40, 500
    )
    assert Counter(zip(map(len, texts.to_pylist()), labels, importance)) == {
        (99, 1, 4): 5,
        (9, 0, 2): 40,
    }


def to_dataframes(spark, rows):
    labels_df = spark.createDataFrame(
        [row[::2] for row in rows], "doc_id long, toxic int"
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


def fitted(spark, rows):
    return toxicity.fit_toxicity(*to_dataframes(spark, rows))


def assert_finds_held_out_insults(model):
    texts, labels = to_arrays(make_labelled_rows(random.Random(1), 300))
    predicted = model.predict(texts) >= toxicity.THRESHOLD
    assert (
        predicted[labels == 1].mean() >= 0.95 and predicted[labels == 0].mean() <= 0.03
    )


@pytest.mark.parametrize("label", [1, 0])
def test_heavily_duplicated_text_does_not_skew_model(spark, label):
    rng = random.Random(0)
    # Random letters produce many distinct n-grams.
    duplicate_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(800)
    )
    rows = [
        *make_labelled_rows(rng, 300),
        *((doc_id, duplicate_text, label) for doc_id in range(300, 450)),
    ]
    model = fitted(spark, rows)
    assert_finds_held_out_insults(model)
    assert all(map(np.array_equal, model, fitted(spark, rows[:301])))


def test_training_sample_deduplicates_texts_per_label(spark):
    rows = [(doc_id, f"text {min(doc_id, 8)}", doc_id % 2) for doc_id in range(200)]
    texts, labels, importance = collect_training_sample(*to_dataframes(spark, rows), 5)
    assert sorted(zip(texts.to_pylist(), labels)) == sorted(
        {(text.encode(), label) for _, text, label in rows}
    )
    assert set(importance) == {1}


def test_highly_predictive_word_does_not_mask_other_insults():
    # Repeat one synthetic insult across distinct texts, so they cannot be deduplicated.
    dominant_rows = [(doc_id, f"grumbleshanks {doc_id}", 1) for doc_id in range(3000)]
    texts, labels = to_arrays(
        [*make_labelled_rows(random.Random(0), 300), *dominant_rows]
    )
    assert_finds_held_out_insults(
        subword_model.train(texts, labels, np.ones(len(labels)))
    )


def test_every_training_ngram_has_an_embedding(model):
    texts, _ = to_arrays(make_labelled_rows(random.Random(0), 300))
    seen = {
        bucket
        for bags in subword_model._iter_ngram_bags(texts)
        for bucket in bags.buckets.ravel().tolist()
    }
    assert model.buckets.tolist() == sorted(seen - {0})
    assert model.folded().predict(texts) == pytest.approx(model.predict(texts))


def test_empty_training_set_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model.predict(pa.array([b"anything"]))[0] < 0.001
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_training_runs_on_executor_and_recovers_from_task_failure(spark, monkeypatch):
    def fail_first_attempt(*sample, train=subword_model.train):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost for the test")
        return train(*sample)

    monkeypatch.setattr(toxicity, "train", fail_first_attempt)
    assert_finds_held_out_insults(
        fitted(spark, list(make_labelled_rows(random.Random(0), 300)))
    )


def reference_score(model, text):
    """Compute the expected score directly from the model definition, one n-gram at a time."""
    embeddings = dict(zip(model.buckets.tolist(), model.vectors.astype(float)))
    bag = []
    for word in re.findall("[0-9a-z\x80-\U0010ffff]+", text.casefold()):
        for length in subword_model.GRAM_LENGTHS:
            for start in range(len(word) + 3 - length):
                ngram_hash = 0
                for character in f" {word} "[start : start + length]:
                    ngram_hash = (
                        ((ngram_hash >> 15 ^ ngram_hash) + ord(character))
                        * 0x9E3779B1
                        % 2**32
                    )
                bag.append(ngram_hash >> 32 - subword_model.BUCKET_BITS)
    embedding_sum = sum(
        (embeddings[bucket] for bucket in bag if bucket in embeddings),
        np.zeros(len(model.weights)),
    )
    clean_logit, toxic_logit = (
        embedding_sum / (len(bag) + subword_model.BAG_PADDING) @ model.weights
        + model.bias
    )
    return 1 / (1 + math.exp(clean_logit - toxic_logit))


def test_scores_match_reference_implementation(model):
    texts = [text for _, text, _ in make_labelled_rows(random.Random(4), 10)] + [
        "",
        "a",
        "You, SNARFWIDGET!é\tw12é",
    ]
    scores = model.predict(pa.array(texts).cast(pa.binary()))
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3, abs=1e-9
    )


def test_cross_entropy_gradients_match_finite_differences(monkeypatch):
    gradients, rng = {}, np.random.default_rng(0)

    def record_gradient(optimizer, by_row, by_column):
        """Randomize the parameter on the first step and record its gradient at that point on the second."""
        parameter = optimizer._parameter
        if parameter.shape not in gradients:
            parameter[:] = rng.normal(size=parameter.shape)
        gradients[parameter.shape] = parameter, np.outer(by_row, by_column)

    monkeypatch.setattr(subword_model._AdamOptimizer, "step", record_gradient)
    monkeypatch.setattr(subword_model, "EPOCHS", 2)
    monkeypatch.setattr(subword_model, "SPARSITY", 0)
    rows = [(0, "you blorp blorp", 1), (1, "thank you", 0), (2, "blorpy tank", 1)]
    fitted_model = subword_model.train(*to_arrays(rows), np.ones(3))

    def loss_at(parameter, idx, delta):
        parameter[idx] += delta
        loss = -np.mean(
            [
                math.log(abs(1 - label - reference_score(fitted_model, text)))
                for _, text, label in rows
            ]
        )
        parameter[idx] -= delta
        return loss

    assert len(gradients) == 3
    for parameter, gradient in gradients.values():
        indices = np.ndindex(parameter.shape)
        expected = [
            (loss_at(parameter, idx, 1 / 64) - loss_at(parameter, idx, -1 / 64)) * 32
            for idx in indices
        ]
        assert gradient.ravel() == pytest.approx(expected, rel=1e-2, abs=1e-6)
