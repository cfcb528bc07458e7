"""The classifier chain. The offensive words here are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import logistic, plans
from smogline.llm.toxicity import count_terms, drop_toxic, score_documents, train_chain
from tests.llm.support import (
    as_tuples,
    make_documents,
    random_words,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, insult INT, toxic INT"


def example(key: int) -> tuple[str, int, int]:
    """Return (text, insult, toxic), where toxic means insult or threat. Offensive words get a unique suffix per key."""
    rng = random.Random(key)
    has_insult = rng.random() < 0.2
    has_threat = rng.random() < 0.15
    words = (
        random_words(key, rng.randint(5, 80), 300)
        + [f"Grubbok{key}!"] * has_insult
        + [f"snarvel{key}"] * has_threat
    )
    return (
        " ".join(rng.sample(words, len(words))),
        int(has_insult),
        int(has_insult or has_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(600)] + [
        (0, example(0)[0]),
        (None, "no id"),
        (600, None),
    ]
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(2, 600)] + [
        (0, None, 0),
        (1, None, None),
        (None, 1, 1),
    ]
    labels += [labels[0], (600, 1, 1), (10**9, 1, 1)]
    training_dfs = make_documents(spark, rows), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    return train_chain(
        *map(with_clashing_columns, training_dfs), ["insult", "toxic"], max_examples=500
    )


def test_count_terms_extracts_words_symbols_and_stems():
    counts, terms = count_terms(pa.array(["", "Éclair, an éclair!"]))
    actual = {
        terms[column].as_py(): count
        for column, count in zip(counts.columns, counts.values)
    }
    assert actual == {
        "éclair ": 2,
        "écla": 2,
        "éclai": 2,
        "éclair": 2,
        "an ": 1,
        ", ": 1,
        "! ": 1,
    }
    assert set(counts.rows) == {1}


def test_logistic_fit_converges():
    rng = np.random.default_rng(0)
    dense = rng.standard_normal((300, 6)) * (rng.random((300, 6)) < 0.5)
    labels = rng.random(300) < logistic.sigmoid(dense @ np.arange(6))
    weights = logistic.fit(
        logistic.Sparse(*np.nonzero(dense), dense[dense != 0], dense.shape), labels, 0.5
    )
    assert dense.T @ (
        logistic.sigmoid(dense @ weights) - labels
    ) + 0.5 * weights == pytest.approx(0, abs=1e-2)


def test_chain_classifies_held_out_texts_and_uses_upstream_predictions(chain):
    texts, *labels = zip(*map(example, range(1000, 1500)))
    assert ((chain.predict(pa.array(texts)) > 0.5) == np.transpose(labels)).mean(
        axis=0
    ).min() > 0.99
    assert chain.weights[1][-1] > 0.5


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []
    mask_inputs = []
    original_fit = logistic.fit
    original_only = logistic.Sparse.only
    monkeypatch.setattr(
        logistic,
        "fit",
        lambda *args: fit_calls.append((args[0], original_fit(*args)))
        or fit_calls[-1][1],
    )
    monkeypatch.setattr(
        logistic.Sparse,
        "only",
        lambda matrix, entries: mask_inputs.append(matrix)
        or original_only(matrix, entries),
    )
    docs_df = make_documents(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in range(200)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, *example(doc_id)[1:]) for doc_id in range(200)], LABEL_SCHEMA
    )
    train_chain(docs_df, labels_df, ["insult", "toxic"])
    base_features = mask_inputs[0]
    augmented_features = mask_inputs[-1]
    folds = fit_calls[1:-1]
    upstream_probs = augmented_features.values[
        augmented_features.columns == base_features.shape[1]
    ]
    held_out_rows = [
        np.setdiff1d(np.arange(200), features.rows) for features, _ in folds
    ]
    assert sorted(np.concatenate(held_out_rows)) == list(range(200))
    for rows, (_, weights) in zip(held_out_rows, folds):
        assert upstream_probs[rows] == pytest.approx(
            logistic.sigmoid(base_features.times(weights))[rows]
        )


def test_handles_edge_case_rows(spark, chain):
    long_text = " ".join(random_words("long", 500_000, 300))
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "w1 w2"),
        (3, "w3"),
        (3, "w3"),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [
                *clean_rows,
                (None, "w1 GRUBBOKS"),
                (5, f"{long_text} snarvels snarvelly"),
            ],
        )
    )
    scored_df = score_documents(docs_df, chain, ["toxic"]).select("doc_id", "rejected")
    assert as_tuples(scored_df) == sorted(
        [*((doc_id, False) for doc_id, _ in clean_rows), (None, True), (5, True)],
        key=repr,
    )
    filtered_df = drop_toxic(docs_df, chain, ["toxic"])
    assert filtered_df.columns == docs_df.columns
    assert as_tuples(filtered_df.select("doc_id", "text")) == sorted(
        clean_rows, key=repr
    )


def test_untrained_chain_rejects_no_documents(spark):
    empty_df = make_documents(spark, [])
    untrained_chain = train_chain(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert score_documents(empty_df, untrained_chain, ["toxic"]).collect() == []
    assert (
        drop_toxic(
            make_documents(spark, [(1, "grubbok")]), untrained_chain, ["toxic"]
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    docs_df, labels_df = (
        plans.read_table(spark, str(corpus.with_name("sf0.1")), name)
        for name in ("documents", "labels")
    )
    held_out_df = docs_df.join(labels_df, "doc_id").where("pmod(hash(text), 4) = 0")
    trained_chain = train_chain(
        docs_df, labels_df.join(held_out_df, "doc_id", "anti"), plans.CATEGORIES
    )
    scored_df = (
        score_documents(held_out_df, trained_chain, plans.HARMFUL_CATEGORIES)
        .join(labels_df, "doc_id")
        .select("toxic", "rejected")
    )
    toxic, rejected = np.array(scored_df.collect(), bool).T
    assert rejected[toxic].mean() > 0.8
    assert rejected[~toxic].mean() < 0.01
