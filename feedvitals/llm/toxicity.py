"""Multi-label toxicity classification with a classifier chain (Read et al., ECML 2009).

Each category has a logistic regression model whose features are the terms in a text, two dense text
statistics, and the predicted probabilities of the preceding categories. Terms are words and their
fixed-length byte prefixes (stems), so the model generalises to inflections not seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    first,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedvitals.llm.arrays import (
    TokenizedTexts,
    apply_text_udf,
    lengths_to_offsets,
    replace_unicode_punctuation,
)
from feedvitals.llm.linear import Features, LinearModel, fit_logistic
from feedvitals.session import materialize_to_parquet

_STEM_BYTES = (4, 6)
_TERM_HASH_BITS = 40
_NUM_DENSE_FEATURES = 2
_NO_FOLD = -1
_MODEL_SCHEMA = "left_out int, bias double, measure_weights array<double>, term_weights array<double>"
# Critical value of the G-test at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one model per category, in order. ``vocabulary`` holds the sorted term hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: tuple[LinearModel, ...]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for the whole text. All are 0 if it has no words."""
        return apply_text_udf(
            self._predict,
            ", ".join(f"`{name}` double" for name in self.categories),
            text,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        features = _index_terms(features, self.vocabulary)
        predictions = []
        for model in self.models:
            predictions.append(model.probabilities(features) * has_words)
            features = features.with_measure(predictions[-1])
        return pa.StructArray.from_arrays(predictions, self.categories)


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    l1: float = 0.05,
    l2: float = 0.01,
) -> ClassifierChain:
    """Train a classifier chain on the documents in ``labels`` (``doc_id`` and a 0/1 column per category).

    The training set is the ``max_examples`` labelled documents with the lowest id hashes. Feature
    selection keeps up to ``max_terms`` terms per category that are significantly more frequent in it.
    Each model is fitted on those terms in a separate Spark task, and only its weights are collected.

    In-sample predictions would make a model overfit to its predecessors, so the chained features are
    out-of-fold probabilities from cross-validation over ``folds`` folds. Identical texts are
    deduplicated to prevent leakage across folds.

    A null label excludes the example from that category only, and conflicting labels resolve to 1.
    Rows with a null id are excluded. A category with no labels predicts 0.5. Other columns are
    ignored.
    """
    if folds < 2 or not categories:
        raise ValueError("Need at least two folds and one category.")
    examples = materialize_to_parquet(
        _build_training_examples(docs, labels, categories, max_examples)
    )
    vocabulary = _vocabulary(examples, len(categories), max_terms)
    examples = _encode_examples(examples, vocabulary).withColumn(
        "fold", pmod("digest", lit(folds)).cast("int")
    )
    fit = partial(fit_logistic, n_terms=len(vocabulary), l1=l1, l2=l2)

    models = []
    for category in range(len(categories)):
        has_successor = category + 1 < len(categories)
        *fold_models, full_model = _fit_in_tasks(
            examples, category, folds if has_successor else 0, fit
        )
        models.append(full_model)
        if has_successor:
            examples = materialize_to_parquet(
                _with_out_of_fold_probability(examples, fold_models)
            )
    return ClassifierChain(tuple(categories), vocabulary, tuple(models))


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``probabilities`` and a ``rejected`` flag, set if any category in ``reject`` exceeds ``threshold``.

    Each row is scored independently on its ``text``. Null and blank texts are never rejected. Existing
    columns with the same names are overwritten.
    """
    scored = docs.withColumn("probabilities", chain.probabilities())
    return scored.withColumn(
        "rejected", _any_above_threshold(col("probabilities"), reject, threshold)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would reject, without adding columns or shuffling."""
    return docs.where(~_any_above_threshold(chain.probabilities(), reject, threshold))


def _any_above_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float
) -> Column:
    return array_max(array(*(probabilities[name] for name in categories))) > threshold


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Return one row per distinct sampled text, with ``digest``, ``answers``, ``measures`` and ``terms``."""
    label_array = array(
        *(F.max(col(name).cast("boolean")).cast("double") for name in categories)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("answers"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = (
        labelled.where(exists("answers", isnotnull))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        dense_features = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_DENSE_FEATURES, features.measures.ravel()
        )
        return pa.StructArray.from_arrays(
            [dense_features, _to_term_lists(features)], ["measures", "terms"]
        )

    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features_col = apply_text_udf(
        featurize, "measures array<double>, terms array<long>"
    ).alias("described")
    merged_labels = array(
        *(F.max(col("answers")[index]) for index in range(len(categories)))
    )
    deduplicated = texts.select(
        xxhash64("text").alias("digest"), "answers", features_col
    ).groupBy("digest")
    deduplicated = deduplicated.agg(
        merged_labels.alias("answers"), first("described").alias("described")
    )
    return deduplicated.select("digest", "answers", "described.*")


def _vocabulary(examples: DataFrame, n_categories: int, max_terms: int) -> np.ndarray:
    """Select each category's most predictive terms by a G-test of their positive rate against the base rate."""
    label_cols = [
        col("answers")[index].alias(f"answer{index}") for index in range(n_categories)
    ]
    label_names = [f"answer{index}" for index in range(n_categories)]
    base_rates = examples.select(*label_cols).agg(*map(avg, label_names)).first()
    rate_aggs = [
        struct(count(name).alias("n"), avg(name).alias("rate")).alias(name)
        for name in label_names
    ]
    term_stats = (
        examples.select(*label_cols, explode("terms").alias("term"))
        .groupBy("term")
        .agg(*rate_aggs)
    )

    def g_statistic(name: str, base_rate: float) -> Column:
        n, rate = col(name)["n"], col(name)["rate"]
        negative_part = when(
            rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
        ).otherwise(0)
        return when(
            rate > base_rate, 2 * n * (rate * log(rate / base_rate) + negative_part)
        ).alias(name)

    trainable = {
        name: rate
        for name, rate in zip(label_names, base_rates)
        if rate is not None and 0 < rate < 1
    }
    if not trainable:
        return np.zeros(0, np.int64)
    scores = term_stats.select(
        "term", *(g_statistic(name, base_rate) for name, base_rate in trainable.items())
    )
    scores = materialize_to_parquet(
        scores.where(array_max(array(*trainable)) > _SIGNIFICANCE_THRESHOLD)
    )
    ranked = (
        scores.where(col(name) > _SIGNIFICANCE_THRESHOLD).orderBy(desc(name), "term")
        for name in trainable
    )
    return np.unique(
        np.concatenate(
            [terms.limit(max_terms).toArrow()["term"].to_numpy() for terms in ranked]
        )
    )


def _encode_examples(examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    @arrow_udf("array<int>")
    def encode_terms(terms: pa.Array) -> pa.Array:
        return _to_term_lists(
            _index_terms(
                Features(np.zeros((len(terms), 0)), *_flatten_term_lists(terms)),
                vocabulary,
            )
        )

    # Materialize so that downstream tasks do not need a second Python worker for this UDF.
    return materialize_to_parquet(examples.withColumn("terms", encode_terms("terms")))


def _fit_in_tasks(
    examples: DataFrame,
    category: int,
    folds: int,
    fit: Callable[[Features, np.ndarray], LinearModel],
) -> list[LinearModel]:
    """Fit one category's models in parallel: one per held-out fold, followed by one on all examples."""
    holdout_folds = [*range(folds), _NO_FOLD]

    def fit_fold(train_set: pa.Table) -> pa.Table:
        train_set = train_set.sort_by("digest")
        features = _features_from_arrow(
            train_set["measures"].combine_chunks(), train_set["terms"].combine_chunks()
        )
        params = vars(fit(features, train_set["answer"].to_numpy()))
        return pa.table(
            {
                "left_out": train_set["left_out"][:1],
                **{name: [value] for name, value in params.items()},
            }
        )

    labelled = examples.withColumn("answer", col("answers")[category]).where(
        isnotnull("answer")
    )
    train_sets = labelled.withColumn("left_out", explode(lit(holdout_folds))).where(
        col("fold") != col("left_out")
    )
    train_sets = train_sets.repartitionById(len(holdout_folds), "left_out").groupBy(
        "left_out"
    )
    rows = train_sets.applyInArrow(fit_fold, _MODEL_SCHEMA).collect()
    models_by_fold = {
        fold: LinearModel(bias, *map(np.array, weights))
        for fold, bias, *weights in rows
    }

    empty = np.zeros(0, np.int64)
    fit_fallback = partial(
        fit,
        Features(np.zeros((0, _NUM_DENSE_FEATURES + category)), empty, empty),
        empty,
    )
    return [models_by_fold.get(fold) or fit_fallback() for fold in holdout_folds]


def _with_out_of_fold_probability(
    examples: DataFrame, fold_models: Sequence[LinearModel]
) -> DataFrame:
    """Append each example's out-of-fold prediction to its dense features (``measures``)."""

    @arrow_udf("double")
    def predict(fold: pa.Array, dense_features: pa.Array, terms: pa.Array) -> pa.Array:
        features = _features_from_arrow(dense_features, terms)
        predictions = np.stack([model.probabilities(features) for model in fold_models])
        return pa.array(predictions[fold.to_numpy(), np.arange(len(fold))])

    return examples.withColumn(
        "measures", array_append("measures", predict("fold", "measures", "terms"))
    )


def _extract_features(texts: pa.Array) -> Features:
    """Extract each text's distinct word and stem hashes, log word count and ratio of distinct terms."""
    words = TokenizedTexts.of(pc.utf8_lower(replace_unicode_punctuation(texts)))
    n_words = np.diff(words.offsets)
    word_rows = np.repeat(np.arange(len(texts)), n_words)
    stem_selectors, stems = zip(*map(words.stems, _STEM_BYTES))
    term_rows = np.concatenate(
        [word_rows, *(word_rows[selector] for selector in stem_selectors)]
    )
    terms = (
        np.concatenate([words.hashes(), *stems]) >> np.uint64(64 - _TERM_HASH_BITS)
    ).view(np.int64)

    pairs = np.sort(term_rows << _TERM_HASH_BITS | terms)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    rows = pairs >> _TERM_HASH_BITS
    distinct_ratio = np.bincount(rows, minlength=len(texts)) / np.maximum(
        np.bincount(term_rows, minlength=len(texts)), 1
    )
    return Features(
        np.column_stack([np.log1p(n_words), distinct_ratio]),
        rows,
        pairs & (1 << _TERM_HASH_BITS) - 1,
    )


def _index_terms(features: Features, vocabulary: np.ndarray) -> Features:
    """Map term hashes to vocabulary indices, dropping out-of-vocabulary terms."""
    indices = pc.index_in(features.terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return Features(
        features.measures, features.rows[indices >= 0], indices[indices >= 0]
    )


def _to_term_lists(features: Features) -> pa.Array:
    lengths = np.bincount(features.rows, minlength=len(features.measures))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), features.terms)


def _features_from_arrow(dense_features: pa.Array, terms: pa.Array) -> Features:
    return Features(
        dense_features.flatten().to_numpy().reshape(len(dense_features), -1),
        *_flatten_term_lists(terms),
    )


def _flatten_term_lists(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(len(terms), dtype=np.int32), terms.value_lengths().to_numpy()
    )
    return rows, terms.flatten().to_numpy()
