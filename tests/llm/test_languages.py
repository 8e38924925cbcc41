from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from feedvitals.llm import queries
from feedvitals.llm.languages import identify_languages, fit_language_profiles
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    read_parquet_rows,
    table,
    with_colliding_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_profile(texts: list[str], size: int) -> list[str]:
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_and_scores_match_reference(spark, sample_dir):
    size = 80
    docs = read_parquet_rows(sample_dir, "documents", "doc_id", "text", "lang")[:60]
    profiles = {
        lang: reference_profile(
            [text for _, text, label in docs if label == lang], size
        )
        for lang in {doc[2] for doc in docs}
    }

    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = reference_profile([text], size)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        return lang, pytest.approx(1 - distance / (size * len(doc_profile)))

    df = table(spark, docs, LABELLED_SCHEMA)
    for row in identify_languages(df, fit_language_profiles(df, size)).collect():
        assert (row.lang_pred, row.score) == predict_language(row.text)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    training_docs = [
        (1, "same words", "yy"),
        (2, "same words", "xx"),
        (3, None, "null"),
        (4, "12", "digits"),
        (5, "zz", None),
    ]
    profiles = fit_language_profiles(table(spark, training_docs, LABELLED_SCHEMA))
    docs = [*edge_case_documents(), (None, "漢字"), (None, "漢字")]
    predictions = identify_languages(
        with_colliding_columns(table(spark, docs), "score", "verdict"), profiles
    ).collect()
    assert profiles.languages == ("xx", "yy")
    assert Counter(row.lang_pred for row in predictions) == {
        "und": 4,
        "xx": len(docs) - 4,
    }
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(1001, 0), (1002, 0), (1003, 0), (1006, 0)}
    assert all(
        0 <= row.score <= 1 for row in predictions
    ) and preserves_colliding_columns(predictions)


def test_empty_tables(spark):
    profiles = fit_language_profiles(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "words")]), profiles).collect() == [
        (1, "words", "und", 0.0)
    ]
    assert identify_languages(table(spark, []), profiles).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            table(
                spark, [(n, "some words", str(n)) for n in range(3)], LABELLED_SCHEMA
            ),
            size=5,
            max_languages=2,
        )
