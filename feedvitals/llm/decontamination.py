"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao et al., WWW 2008)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    zip_with,
)

from feedvitals.llm.arrays import (
    TokenizedTexts,
    hash_arrays,
    excerpts,
    apply_text_udf,
    lengths_to_offsets,
    iter_batch_slices,
    sanitize_utf8,
)
from feedvitals.llm.columns import tokenize_lowercase
from feedvitals.llm.frames import salted_left_join, merge_overlapping_spans
from feedvitals.session import materialize_to_parquet

# Matches the tokenization of arrays.TokenizedTexts: runs of letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BLOOM_BITS_PER_TOKEN = 128
_MAX_BLOOM_BITS = 1 << 27

_SHINGLES_SCHEMA = (
    "array<struct<token long, position long, width int, before int, context string>>"
)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    max_changed: int = 0,
    shingle_words: int = 4,
) -> DataFrame:
    """Compute each document's overlap with windows of the ``benchmark`` items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case and punctuation and allows up to ``max_changed`` word substitutions. That limit is
    lowered for windows that would otherwise be too short to keep one shingle intact.

    Returns ``doc_id``, ``n_words``, ``spans`` (the merged word ranges of the matches), ``n_hit`` (the number
    of matched words), the sorted matching ``item_ids``, and ``contaminated``, which is true if at least one
    word matches and the matched fraction is at least ``min_share``.

    Each window is a set of shingles, ordered by ascending corpus frequency. A substitution affects at most
    ``shingle_words`` of them, so every match must contain a shingle from a short prefix of that ordering.
    Only these prefix tokens are used as join keys. Candidates go through length and positional filters,
    which check that the window fits in the document, and are then verified word by word.
    The benchmark can be any size: tasks only receive a Bloom filter of it, capped at 16 MB.

    Null and blank texts have no words, so such documents are clean and such items produce no windows. Each
    row of ``docs`` yields one output row, including duplicates and null ids. Item ids are deduplicated; an
    item with a null id still matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or max_changed < 0:
        raise ValueError(
            "Windows and shingles need a word, and max_changed must not be negative."
        )
    item_windows = materialize_to_parquet(
        _extract_benchmark_windows(benchmark, window_words)
    )
    shingles = materialize_to_parquet(
        _extract_window_shingles(
            item_windows.select("window", "length").distinct(), shingle_words
        )
    )
    prefixes = materialize_to_parquet(
        _select_prefix_shingles(
            shingles, _count_corpus_tokens(docs, _BloomFilter.of(shingles)), max_changed
        )
    )

    probe_col = apply_text_udf(
        _BloomFilter.of(prefixes).prober(window_words),
        f"n_words long, probes {_SHINGLES_SCHEMA}",
    )
    doc_probes = docs.select("doc_id", probe_col.alias("found")).select(
        "doc_id", "found.*"
    )
    doc_probes = materialize_to_parquet(
        doc_probes.withColumn("row", monotonically_increasing_id())
    )
    matches = materialize_to_parquet(
        _verify_candidates(
            doc_probes.select("row", "n_words", inline("probes")), prefixes
        )
    )

    matched_items = matches.select("row", "window").join(item_windows, "window")
    matched_items = matched_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["stop"] - span["start"]
    )
    overlap = doc_probes.drop("probes").join(
        merge_overlapping_spans(matches, ["row"]).join(matched_items, "row"),
        "row",
        "left",
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    overlap = overlap.select(
        "doc_id", "n_words", spans.alias("spans"), n_hit.alias("n_hit"), item_ids
    )
    return overlap.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= min_share),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_kwargs: float
) -> DataFrame:
    """Drop the documents that :func:`compute_benchmark_overlap` flags with ``overlap_kwargs``, keeping all columns.

    Rows that share an id, including a null id, are kept only if all of them are clean.
    """
    contaminated = compute_benchmark_overlap(docs, benchmark, **overlap_kwargs).where(
        "contaminated"
    )
    # Materialize the ids so Spark knows their size and can broadcast them when they fit, avoiding a shuffle of the texts.
    contaminated = materialize_to_parquet(contaminated.select("doc_id"))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``window`` texts of each item, with their ``length`` in words."""
    items = benchmark.select(
        "item_id", tokenize_lowercase("text", _WORD_PATTERN).alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    windows = items.select("item_id", explode(windows).alias("window")).distinct()
    return windows.withColumn("length", size(split("window", " ")))


def _extract_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per window shingle, with its hash (``token``), word count (``width``) and offset (``place``)."""
    probe_all_shingles = _BloomFilter(
        np.full(1, 0xFF, np.uint8), range(1, shingle_words + 1)
    ).prober(0)
    probes_col = apply_text_udf(
        probe_all_shingles, f"n_words long, probes {_SHINGLES_SCHEMA}", "window"
    )["probes"]
    shingles = windows.withColumn("probes", probes_col).select(
        "window", "length", inline_outer("probes")
    )
    widest_shingles = shingles.where(
        col("width") == least("length", lit(shingle_words))
    )
    return widest_shingles.select(
        "window", "length", "token", "width", col("position").alias("place")
    )


def _count_corpus_tokens(docs: DataFrame, bloom_filter: _BloomFilter) -> DataFrame:
    """Return the corpus ``frequency`` of each token that passes the Bloom filter."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_arrays = [
                bloom_filter.sift(TokenizedTexts.of(batch["text"][row_slice]))[0]
                for row_slice in iter_batch_slices(batch["text"])
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(token_arrays), return_counts=True)),
                ["token", "count"],
            )

    counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        count_tokens, "token long, count long"
    )
    return counts.groupBy("token").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, token_counts: DataFrame, max_changed: int
) -> DataFrame:
    """Select enough of each window's rarest shingles that at least one is intact after ``allowed`` substitutions."""
    rarest_first = Window.partitionBy("window").orderBy(
        col("frequency").asc_nulls_first(), "token", "place"
    )
    allowed_changes = least(lit(max_changed), floor(col("length") / col("width")) - 1)
    ranked = salted_left_join(shingles, token_counts, "token", spread_by="window")
    ranked = ranked.withColumns(
        {"rank": row_number().over(rarest_first), "allowed": allowed_changes}
    )
    # Skip tokens that are absent from the corpus, since they cannot match.
    prefix_filter = (col("rank") <= col("allowed") * col("width") + 1) & col(
        "frequency"
    ).isNotNull()
    return ranked.where(prefix_filter).drop("rank", "frequency")


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the ``start`` and ``stop`` of each ``window`` match in a ``row``."""
    start = col("position") - col("place")
    stop = start + col("length")
    in_bounds = (
        (col("length") <= col("n_words")) & (start >= 0) & (stop <= col("n_words"))
    )
    words = F.slice(
        split("context", " +"),
        (col("before") - col("place") + 1).cast("int"),
        col("length"),
    )
    n_changed = size(
        F.filter(
            zip_with(words, split("window", " "), lambda a, b: a != b),
            lambda differs: differs,
        )
    )
    matches = probes.join(prefixes, ["token", "width"]).where(
        when(in_bounds, n_changed <= col("allowed"))
    )
    return matches.select("row", "window", start.alias("start"), stop.alias("stop"))


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of shingle tokens. False positives are dropped by the downstream join."""

    bits: np.ndarray
    widths: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _BloomFilter:
        n_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
        n_bits = min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_TOKEN << n_shingles.bit_length())
        hash_halves = shingles.select(
            explode(array("token", shiftright("token", 32))).alias("half")
        )
        bit_indices = hash_halves.select(
            col("half").bitwiseAND(n_bits - 1).cast("int").alias("slot")
        )
        packed_bits = (
            bit_indices.groupBy(shiftright("slot", 6))
            .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[packed_bits[0].to_numpy()] = packed_bits[1].to_numpy()
        return cls(bits.view(np.uint8), sorted(widths))

    def sift(self, words: TokenizedTexts) -> np.ndarray:
        """Return a 3 x N array of token, first word index and width for the shingles that pass, in text order."""
        hashes = words.hashes()
        hits = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            n_shingles = max(0, len(hashes) - width + 1)
            tokens = hash_arrays(
                *(hashes[offset : offset + n_shingles] for offset in range(width))
            ).view(np.int64)
            starts = np.flatnonzero(self._has(tokens))
            starts = starts[
                self._has(tokens[starts] >> 32)
                & (words.text_of(starts) == words.text_of(starts + width - 1))
            ]
            hits.append(np.stack([tokens[starts], starts, np.full(len(starts), width)]))
        hits = np.hstack(hits)
        return hits[:, np.argsort(hits[1], kind="stable")]

    def prober(self, context_words: int) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps texts to their word counts and passing shingles, with surrounding context."""

        def probe(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts.of(texts)
            tokens, starts, widths = self.sift(words)
            text_idx = words.text_of(starts)
            context_first = np.maximum(starts - context_words, words.offsets[text_idx])
            context_last = np.minimum(
                starts + context_words, words.offsets[text_idx + 1] - 1
            )
            context = excerpts(
                words.data, words.starts[context_first], words.stops[context_last]
            ).cast(pa.string())
            position = starts - words.offsets[text_idx]
            n_before = (starts - context_first).astype(np.int32)
            shingles = pa.StructArray.from_arrays(
                [tokens, position, widths.astype(np.int32), n_before, context],
                ["token", "position", "width", "before", "context"],
            )
            shingles_per_text = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
                shingles,
            )
            return pa.StructArray.from_arrays(
                [np.diff(words.offsets), shingles_per_text], ["n_words", "probes"]
            )

        return probe

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes & (8 * len(self.bits) - 1)
        return (
            self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).astype(bool)
