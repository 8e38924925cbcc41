from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from feedvitals.llm import queries, toxicity
from feedvitals.llm.inputs import read_table
from feedvitals.llm.linear import Features, fit_logistic
from feedvitals.llm.toxicity import drop_toxic, score_toxicity, train_classifier_chain
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
)

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def labelled_corpus(ids: range) -> tuple[list, list]:
    """Generate documents and labels, using made-up words for insults and threats. A document with both is severe."""
    docs, labels = [], []
    for doc_id in ids:
        rng = random.Random(doc_id)
        insult = int(rng.random() < 0.3)
        threat = int(rng.random() < 0.3)
        toxic_words = [f"“Grubnik{rng.randrange(4)}”"] * insult + [
            f"zorch{rng.randrange(4)}!"
        ] * threat
        docs.append((doc_id, " ".join([generate_text(doc_id, 40), *toxic_words])))
        labels.append((doc_id, insult, threat, insult & threat))
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = labelled_corpus(range(600))
    docs += [*edge_case_documents()[:6], (None, "no id"), docs[0]]
    labels += [
        (1001, 0, None, None),
        (1002, None, None, None),
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        labels[0],
    ]
    return train_classifier_chain(
        with_colliding_columns(table(spark, docs), "answers"),
        table(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_predicts_all_categories_for_unseen_documents(spark, chain):
    docs, labels = labelled_corpus(range(2000, 2200))
    scored = (
        score_toxicity(table(spark, docs), chain, reject=["insult", "threat"])
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, *(round(p) for p in row.probabilities)) for row in scored
    ] == labels
    assert [row.rejected for row in scored] == [any(label[1:]) for label in labels]


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.measure_weights) for model in chain.models] == [2, 3, 4]
    assert min(chain.models[-1].measure_weights[2:]) > 2


@pytest.fixture
def fits(monkeypatch) -> list[tuple[list, list]]:
    """Record the training examples and fitted models for each category."""
    calls, original_fit = [], toxicity._fit_in_tasks

    def record_fit(examples, *args):
        calls.append(
            (examples.orderBy("digest").collect(), original_fit(examples, *args))
        )
        return calls[-1][1]

    monkeypatch.setattr(toxicity, "_fit_in_tasks", record_fit)
    return calls


def test_later_models_train_on_out_of_fold_predictions(spark, fits):
    def build_features(examples: list) -> Features:
        term_coordinates = [
            (row_index, term)
            for row_index, example in enumerate(examples)
            for term in example.terms
        ]
        return Features(
            np.array([example.measures[:2] for example in examples]),
            *np.array(term_coordinates).T,
        )

    docs, labels = labelled_corpus(range(200))
    chain = train_classifier_chain(
        table(spark, docs),
        table(spark, labels, LABELS_SCHEMA),
        CATEGORIES[:2],
        folds=3,
        l1=0.1,
        l2=0.1,
    )
    chained_examples, _ = fits[1]
    for fold in range(3):
        held_out_rows, train_rows = (
            [row for row in chained_examples if (row.fold == fold) == held_out]
            for held_out in (True, False)
        )
        train_labels = np.array([row.answers[0] for row in train_rows])
        model = fit_logistic(
            build_features(train_rows), train_labels, len(chain.vocabulary), 0.1, 0.1
        )
        assert [row.measures[2] for row in held_out_rows] == pytest.approx(
            model.probabilities(build_features(held_out_rows))
        )


def test_training_sample_is_capped_at_max_examples(spark, fits):
    docs, labels = labelled_corpus(range(100))
    train_classifier_chain(
        table(spark, docs),
        table(spark, labels, LABELS_SCHEMA),
        ["insult"],
        max_examples=30,
    )
    assert [len(examples) for examples, _ in fits] == [30]


def test_fit_logistic_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    term_presence = rng.random((400, 6)) < 0.3
    dense_features = rng.normal(size=(400, 1))
    labels = (rng.random(400) < 0.1 + 0.6 * term_presence[:, 0]).astype(float)
    features = Features(dense_features, *np.nonzero(term_presence))
    model = fit_logistic(features, labels, 6, l1=2.0, l2=0.5)
    gradient = (
        model.probabilities(features) - labels
    ) @ term_presence + 0.5 * model.term_weights
    is_nonzero = model.term_weights != 0
    assert gradient[is_nonzero] == pytest.approx(
        -2.0 * np.sign(model.term_weights[is_nonzero]), abs=0.2
    )
    assert is_nonzero[0] and (abs(gradient[~is_nonzero]) <= 2.2).all()


@pytest.mark.parametrize(
    ("scale", "recall", "false_alarms"), [("sf0.01", 0.7, 0.05), ("sf0.1", 0.85, 0.01)]
)
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, sample_dir, scale, recall, false_alarms
):
    data_dir = str(Path(sample_dir).with_name(scale))
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    chain = queries.train_toxicity_chain(docs, labels.where("doc_id % 4 != 0"))
    scored = score_toxicity(docs, chain, ["toxic"]).join(
        labels.where("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = dict(
        scored.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] >= recall and rejection_rates[0] <= false_alarms


def test_report_scores_every_document(spark, sample_dir):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == read_table(spark, sample_dir, "documents").count()
    )
    assert all(row.toxic == (row.toxic_probability > 0.5) for row in rows)


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insult(spark, chain):
    non_toxic_docs = [*edge_case_documents(), (None, "no id"), (None, "no id")]
    docs = table(
        spark, [*non_toxic_docs, (1, generate_text(1, 100_000) + " GRUBNIK1 grubnik2")]
    )
    actual = drop_toxic(
        with_colliding_columns(docs, "probabilities"), chain, CATEGORIES
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        non_toxic_docs, key=str
    )
    assert preserves_colliding_columns(actual)


@pytest.mark.parametrize("labels", [[], [(1, 0, 0, 0)]])
def test_rejects_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = table(spark, [(1, "some words")])
    chain = train_classifier_chain(
        docs, table(spark, labels, LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs, chain, CATEGORIES).count() == 1
    assert drop_toxic(table(spark, []), chain, CATEGORIES).collect() == []
