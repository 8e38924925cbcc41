"""Detection of license texts and notices in documents by template alignment."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from feedvitals.llm.alignment import patience_alignment
from feedvitals.llm.arrays import (
    WORD_TRANSLATION_TABLE,
    apply_text_udf,
    replace_unicode_punctuation,
)
from feedvitals.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

_MATCHES_SCHEMA = "array<struct<license string, category string, coverage double, start long, stop long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``licenses``, an array of the matches in the full ``text``, ordered by position. Each struct holds:

    - ``license`` and ``category``, from the template;
    - ``coverage``, the fraction of template words matched by patience alignment, at least ``min_coverage``;
    - ``start`` and ``stop``, the half-open word range from the first aligned word to the last.

    Matching ignores ASCII case and punctuation. Each template is aligned against a window around each seed
    word, padded by half the template length on both sides. This finds notices in texts of any length
    without matching words that are scattered across the text. Overlapping matches are resolved by the
    highest alignment score (aligned words minus missing and inserted words); ties go to the earlier
    template.

    Null and blank texts have no matches. Returns one row per input row, overwriting any existing
    ``licenses`` column. The templates are shipped to every task.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1.")
    compiled_templates = [
        _CompiledTemplate.of(template, min_coverage) for template in templates
    ]
    templates_by_seed = defaultdict(list)
    for template_idx, compiled in enumerate(compiled_templates):
        for seed_pos in compiled.seeds:
            templates_by_seed[compiled.words[seed_pos]].append(template_idx)
    seed_words = frozenset(templates_by_seed)

    def find_matches(words: list[bytes]) -> list[_LicenseMatch]:
        matched_seeds = seed_words.intersection(words)
        if not matched_seeds:
            return []
        seed_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in matched_seeds:
                seed_positions[word].append(pos)
        candidates = sorted(
            {
                template_idx
                for word in matched_seeds
                for template_idx in templates_by_seed[word]
            }
        )
        return _drop_overlapping_matches(
            [
                scored_match
                for template_idx in candidates
                for scored_match in compiled_templates[template_idx].find(
                    words, seed_positions
                )
            ]
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_matches(words) for words in _tokenize(texts)],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    return docs.withColumn("licenses", apply_text_udf(scan_batch, _MATCHES_SCHEMA))


class _LicenseMatch(NamedTuple):
    license: str
    category: str
    coverage: float
    start: int
    stop: int


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized template. A match aligns at least ``needed`` words, including one of the positions in ``seeds``."""

    template: LicenseTemplate
    words: list[bytes]
    required: frozenset[bytes]
    needed: int
    seeds: list[int]

    @classmethod
    def of(cls, template: LicenseTemplate, min_coverage: float) -> _CompiledTemplate:
        words, required = _tokenize(pa.array([template.text, template.required]))
        if not words or not set(required) <= set(words):
            raise ValueError(
                f"A template of {template.license} is empty or lacks a word that it requires."
            )
        min_aligned = math.ceil(round(min_coverage * len(words), 9))
        # Seed on long words, which are rare in prose and so produce the fewest false-positive candidates.
        if required:
            seeds = [
                pos for pos, word in enumerate(words) if word == max(required, key=len)
            ]
        else:
            seeds = sorted(range(len(words)), key=lambda pos: -len(words[pos]))[
                : len(words) - min_aligned + 1
            ]
        return cls(template, words, frozenset(required), min_aligned, seeds)

    def find(
        self, words: list[bytes], seed_positions: Mapping[bytes, list[int]]
    ) -> Iterator[tuple[int, _LicenseMatch]]:
        """Yield ``(score, match)`` pairs, given the text's ``words`` and the positions of the seed words in it."""
        template_len = len(self.words)
        vocabulary = set(self.words)
        match_stop = 0
        padding = template_len // 2
        for candidate_start in sorted(
            {
                pos - seed_pos
                for seed_pos in self.seeds
                for pos in seed_positions.get(self.words[seed_pos], ())
            }
        ):
            window_start = max(match_stop, candidate_start - padding)
            window = words[window_start : candidate_start + template_len + padding]
            if sum(map(vocabulary.__contains__, window)) < self.needed:
                continue
            aligned = [
                window_start + pos for _, pos in patience_alignment(self.words, window)
            ]
            if len(aligned) >= self.needed and self.required <= {
                words[pos] for pos in aligned
            }:
                match_start = aligned[0]
                match_stop = aligned[-1] + 1
                n_missing = template_len - len(aligned)
                n_inserted = match_stop - match_start - len(aligned)
                match = _LicenseMatch(
                    self.template.license,
                    self.template.category,
                    len(aligned) / template_len,
                    match_start,
                    match_stop,
                )
                yield len(aligned) - n_missing - n_inserted, match


def _drop_overlapping_matches(
    scored_matches: list[tuple[int, _LicenseMatch]],
) -> list[_LicenseMatch]:
    selected, covered_positions = [], set()
    for _, match in sorted(scored_matches, key=lambda scored_match: -scored_match[0]):
        if covered_positions.isdisjoint(range(match.start, match.stop)):
            covered_positions.update(range(match.start, match.stop))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in replace_unicode_punctuation(texts).cast(pa.binary()).to_pylist():
        yield text.translate(WORD_TRANSLATION_TABLE).split()
