"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from feedvitals.llm.arrays import (
    apply_text_udf,
    lengths_to_offsets,
    iter_batch_slices,
    sanitize_utf8,
)
from feedvitals.llm.columns import pack_row_struct

UNDETERMINED_LANGUAGE = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_NULL_NGRAM = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if it is not in the top ``size``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each text."""
        strings = texts.to_pylist()
        ngrams, offsets = _extract_ngrams(strings)
        predictions = [
            (
                self._nearest(ngrams[start:stop])
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for text, (start, stop) in zip(strings, pairwise(offsets))
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        ngrams, counts = np.unique(ngrams[ngrams != _NULL_NGRAM], return_counts=True)
        text_profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.searchsorted(self.grams, text_profile).clip(
            max=len(self.grams) - 1
        )
        ranks = self.ranks[indices]
        is_ranked = (ranks >= 0) & (self.grams[indices] == text_profile)[:, None]
        distances = np.where(
            is_ranked, np.abs(ranks - np.arange(len(text_profile))[:, None]), self.size
        ).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(text_profile)
        )


def fit_language_profiles(
    docs: DataFrame, size: int = 600, max_languages: int = 500
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang``, counted over the full text of all its documents.

    The n-grams are character 1- to 3-grams of lowercased words, padded with a space on each side.
    Frequency ties are broken by length, then by code point. Rows with a null language or no letters
    are ignored, and rows are not deduplicated. The profiles are shipped to every task, so more than
    ``max_languages`` languages raises ``ValueError``.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in iter_batch_slices(texts):
                    ngrams = _extract_ngrams(texts[row_slice].to_pylist())[0]
                    ngrams, counts = np.unique(
                        ngrams[ngrams != _NULL_NGRAM], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(count_ngrams, "lang string, gram long, count long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = (
        counts.withColumn("rank", rank)
        .where(col("rank") <= size)
        .limit(size * max_languages + 1)
        .toArrow()
    )

    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_idx, language_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to that of the full ``text``, and its ``score``.

    The out-of-place distance sums the rank differences between the text's most frequent n-grams and the
    language profile, with a penalty of the profile size for each missing n-gram. The score ranges from 1
    at zero distance to 0 at the maximum distance. Ties go to the language that sorts first.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the profiles are empty.
    Returns one row per input row, overwriting any existing ``lang_pred`` and ``score`` columns.
    """
    prediction = apply_text_udf(profiles.classify, "lang_pred string, score double")
    return docs.select(
        pack_row_struct(docs, "lang_pred", "score"), prediction.alias("verdict")
    ).select("row.*", "verdict.*")


def _extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-packed unigram, bigram and trigram starting at each character, and each text's row offset."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    translation_table = np.bincount(code_points)
    unique_code_points = np.flatnonzero(translation_table)
    translation_table[unique_code_points] = [
        _normalize_code_point(chr(code_point)) for code_point in unique_code_points
    ]

    normalized = np.append(translation_table[code_points], [_SPACE, _SPACE])
    first = normalized[:-2]
    second = normalized[1:-1]
    third = normalized[2:]
    bigrams = first << _CODE_POINT_BITS | second
    ngrams = np.empty((len(code_points), 3), np.int64)
    ngrams[:, 0] = np.where(first != _SPACE, first, _NULL_NGRAM)
    ngrams[:, 1] = np.where(
        (first != _SPACE) | (second != _SPACE), bigrams, _NULL_NGRAM
    )
    ngrams[:, 2] = np.where(
        second != _SPACE, bigrams << _CODE_POINT_BITS | third, _NULL_NGRAM
    )
    return ngrams, lengths_to_offsets([len(text) + 2 for text in texts])


def _normalize_code_point(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or that of a space for any other character."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
