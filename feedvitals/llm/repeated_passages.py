"""Exact substring deduplication across documents, using a partitioned suffix array.

The suffix array of a large corpus does not fit on one machine, and shuffling every suffix would move
fifty times the corpus size. Suffixes are therefore partitioned by their *anchor* (minimizer): the short
substring with the lowest hash within their first ``min_bytes``. Suffixes that share a prefix of that
length have the same anchor and are processed by the same task. Adjacent suffixes usually share an
anchor too, so they are shuffled together as one *chunk* of text. Hashes only determine partitioning;
duplicates are detected by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    xxhash64,
)

from feedvitals.llm.arrays import (
    hash_arrays,
    sliding_uint64_view,
    excerpts,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from feedvitals.llm.columns import pack_row_struct
from feedvitals.llm.frames import merge_overlapping_spans
from feedvitals.llm.suffix_arrays import longest_previous_factors
from feedvitals.session import setting, get_shuffle_partitions, materialize_to_parquet

_DOCUMENT_KEY = ["doc_id", "checksum"]
_SPANS_SCHEMA = "doc_id long, checksum long, start long, stop long"
_CHUNKS_SCHEMA = (
    "anchor long, doc_id long, checksum long, start long, length long, text binary"
)

_TILE_BYTES = 1 << 16
_COMBINE_BATCH_BYTES = 8 << 20
_SAMPLED_BYTES_PER_TASK = 1 << 14
_MAX_SUFFIXES_PER_ANCHOR = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, passes: int = 3, task_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte ranges (``start``, ``stop``), and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also occurs in
    a document with a smaller integer ``doc_id``. The first occurrence is kept, as are repeats within a
    single document. A range may split a character; use ``make_valid_utf8(kept)`` to get valid text.

    The chunks total about four times the corpus size. They are sorted in ``passes`` that each handle a
    subset of the anchors and clean up their shuffle files, trading extra scans for lower disk usage.
    Each task sorts the suffixes of about ``task_bytes`` of text, a few thousand chunks at a time.

    Null text is treated as empty. Every input row is returned exactly once. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Existing
    ``removed`` and ``kept`` columns are replaced.
    """
    if min_bytes < 8 or passes < 1:
        raise ValueError("Need passages of at least 8 bytes, and at least one pass.")
    text = coalesce("text", lit("")).cast("binary")
    # The checksum distinguishes different texts that share an id.
    key_columns = col("doc_id").cast("long"), crc32(text).alias("checksum")
    rows = docs.select(
        pack_row_struct(docs, "removed", "kept"), *key_columns, text.alias("text")
    )
    spans = _find_repeated_spans(
        rows.drop("row").where(col("doc_id").isNotNull()), min_bytes, passes, task_bytes
    )
    removed = coalesce("spans", array())
    deduplicated_text = arrow_udf(_remove_spans, "binary")("text", removed)
    return rows.join(spans, _DOCUMENT_KEY, "left").select(
        "row.*", removed.alias("removed"), deduplicated_text.alias("kept")
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, passes: int, task_bytes: int
) -> DataFrame:
    spark = texts.sparkSession
    bytes_per_pass = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // passes
    n_partitions = max(get_shuffle_partitions(spark), bytes_per_pass // task_bytes)
    skewed_anchors = _crowded_anchors(
        texts, min_bytes, min(bytes_per_pass // n_partitions, _MAX_SUFFIXES_PER_ANCHOR)
    )

    def run_pass(pass_index: int) -> DataFrame:
        chunks = texts.mapInArrow(
            _TextChunker(min_bytes, pass_index, passes, skewed_anchors).pieces,
            _CHUNKS_SCHEMA,
        )
        sorted_chunks = chunks.repartition(n_partitions, "anchor").sortWithinPartitions(
            "anchor"
        )
        return materialize_to_parquet(
            sorted_chunks.mapInArrow(
                partial(_iter_duplicate_spans, min_bytes=min_bytes), _SPANS_SCHEMA
            )
        )

    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        spans = reduce(DataFrame.unionByName, map(run_pass, range(passes)))
        return materialize_to_parquet(merge_overlapping_spans(spans, _DOCUMENT_KEY))


def _crowded_anchors(
    texts: DataFrame, min_bytes: int, most_suffixes: int
) -> np.ndarray:
    """Find skewed anchors, estimated from a sample to have more than ``most_suffixes`` distinct suffixes.

    These occur at the boundaries of boilerplate, for example. Sampling only affects load balancing, not
    the result. Only the most skewed anchors are returned, up to 8 MB.
    """
    sample = texts.sample(
        min(1.0, _SAMPLED_BYTES_PER_TASK / max(1, most_suffixes)), seed=0
    )
    chunks = sample.mapInArrow(_TextChunker(min_bytes).pieces, _CHUNKS_SCHEMA).where(
        col("text").isNotNull()
    )
    distinct_chunks = chunks.select("anchor", "length", xxhash64("text")).distinct()
    suffix_counts = distinct_chunks.groupBy("anchor").agg(
        F.sum(col("length") - min_bytes + 1).alias("suffixes")
    )
    skewed_anchors = (
        suffix_counts.where(col("suffixes") > _SAMPLED_BYTES_PER_TASK)
        .orderBy(desc("suffixes"))
        .limit(1 << 20)
    )
    return np.sort(skewed_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _TextChunker:
    """Split texts into chunks and emit those where ``anchor % shares == share``."""

    min_bytes: int
    share: int = 0
    shares: int = 1
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _COMBINE_BATCH_BYTES):
                texts = batch[row_slice]
                data, offsets = flatten_to_bytes(texts["text"])
                tile_starts = range(0, len(data) - self.min_bytes + 1, _TILE_BYTES)
                if tile_starts:
                    yield _combine_duplicate_chunks(
                        pa.concat_batches(
                            [
                                self._cut(texts, data, offsets, tile_start)
                                for tile_start in tile_starts
                            ]
                        )
                    )

    def _cut(
        self,
        texts: pa.RecordBatch,
        data: np.ndarray,
        offsets: np.ndarray,
        tile_start: int,
    ) -> pa.RecordBatch:
        """Build the chunks for the suffixes that start within one tile of the byte buffer."""
        anchors = self._anchors(
            data[tile_start : tile_start + _TILE_BYTES + self.min_bytes - 1]
        )
        is_chunk_start = _find_run_starts(anchors)
        is_chunk_start[
            offsets[
                slice(
                    *np.searchsorted(offsets, [tile_start, tile_start + len(anchors)])
                )
            ]
            - tile_start
        ] = True
        starts = np.flatnonzero(is_chunk_start) + tile_start
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], tile_start + len(anchors)) + self.min_bytes - 1,
            offsets[row_indices + 1],
        )

        anchors = anchors[is_chunk_start]
        keep_mask = (stops - starts >= self.min_bytes) & (
            anchors % np.uint64(self.shares) == self.share
        )
        anchors, row_indices, starts, stops = (
            anchors[keep_mask],
            row_indices[keep_mask],
            starts[keep_mask],
            stops[keep_mask],
        )
        return pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                **{name: texts[name].to_numpy()[row_indices] for name in _DOCUMENT_KEY},
                "start": starts - offsets[row_indices],
                "length": stops - starts,
                "text": excerpts(data, starts, stops),
            }
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute each suffix's anchor, replacing skewed anchors with a hash of the full ``min_bytes`` prefix."""
        window_bytes = max(8, 2 * self.min_bytes // 5)
        anchors = _hash_substrings(data, window_bytes)
        step = 1
        while step := min(step, self.min_bytes - window_bytes):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            window_bytes = window_bytes + step
            step = 2 * step
        if len(self.crowded):
            is_skewed = (
                self.crowded.take(np.searchsorted(self.crowded, anchors), mode="clip")
                == anchors
            )
            anchors[is_skewed] = _hash_substrings(data, self.min_bytes)[is_skewed]
        return anchors


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    uint64_windows = sliding_uint64_view(data).copy()
    n_substrings = len(data) - length + 1
    return hash_arrays(
        *(
            uint64_windows[offset : offset + n_substrings]
            for offset in [*range(0, length - 8, 8), length - 8]
        )
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _combine_duplicate_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Mark exact duplicates of an earlier document's chunks within the batch, as a map-side combine.

    Their text is set to null and their anchor is replaced by ``doc_id``, so even a passage that occurs
    in a third of all documents does not skew the shuffle.
    """
    doc_ids = chunks["doc_id"].to_numpy()
    text_codes = pc.dictionary_encode(chunks["text"]).indices.to_numpy()
    min_doc_ids = np.full(len(chunks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = pa.array(doc_ids > min_doc_ids[text_codes])
    columns = dict(zip(chunks.schema.names, chunks.columns))
    columns["anchor"] = pc.if_else(is_duplicate, chunks["doc_id"], chunks["anchor"])
    columns["text"] = pc.if_else(
        is_duplicate, pa.scalar(None, pa.binary()), chunks["text"]
    )
    return pa.record_batch(columns)


def _iter_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove. The input chunks must be sorted by anchor."""
    for chunks in _rebatch_by_anchor(batches):
        known_duplicates = chunks.filter(chunks["text"].is_null())
        yield _to_document_spans(
            known_duplicates, 0, known_duplicates["length"].to_numpy()
        )

        chunks = chunks.filter(chunks["text"].is_valid())
        # Skip chunks with a unique anchor, since they cannot match any other chunk.
        is_run_start = _find_run_starts(chunks["anchor"].to_numpy())
        chunks = chunks.filter(~(is_run_start & np.roll(is_run_start, -1)))
        if len(chunks):
            yield _match_chunks(chunks, min_bytes)


def _match_chunks(chunks: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find duplicate spans, reusing matches for a document's identical chunks so repetitive text is sorted once."""
    doc_codes = np.unique(chunks["doc_id"].to_numpy(), return_inverse=True)[1]
    dedup_keys = (
        doc_codes * len(chunks)
        + pc.dictionary_encode(chunks["text"]).indices.to_numpy()
    )
    _, unique_indices, inverse_indices = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    chunk_indices, starts, stops = _find_repeated_ranges(
        chunks.take(unique_indices), min_bytes
    )

    match_counts = np.bincount(chunk_indices, minlength=len(unique_indices))
    match_indices = concat_ranges(
        lengths_to_offsets(match_counts)[inverse_indices], match_counts[inverse_indices]
    )
    matched_chunks = chunks.drop_columns("text").take(
        np.repeat(np.arange(len(chunks)), match_counts[inverse_indices])
    )
    return _to_document_spans(
        matched_chunks, starts[match_indices], stops[match_indices]
    )


def _find_repeated_ranges(
    chunks: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and stop of each run of suffixes matching ``min_bytes`` of an earlier document."""
    data, offsets = flatten_to_bytes(chunks["text"])
    n_suffixes = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], n_suffixes)
    match_lengths = longest_previous_factors(
        data, starts, np.repeat(chunks["doc_id"].to_numpy(), n_suffixes), min_bytes
    )

    match_starts = starts[match_lengths >= min_bytes]
    is_run_start = _find_run_starts(match_starts - np.arange(len(match_starts)))
    first_starts = match_starts[is_run_start]
    last_starts = match_starts[np.roll(is_run_start, -1)]
    chunk_indices = np.searchsorted(offsets, first_starts, "right") - 1
    return (
        chunk_indices,
        first_starts - offsets[chunk_indices],
        last_starts + min_bytes - offsets[chunk_indices],
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that all rows with the same anchor are in one batch."""
    pending = []
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        last_run_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_run_start:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _to_document_spans(
    chunks: pa.RecordBatch, starts: np.ndarray | int, stops: np.ndarray
) -> pa.RecordBatch:
    """Convert chunk-relative ranges to document-relative spans."""
    chunk_starts = chunks["start"].to_numpy()
    return pa.record_batch(
        {
            **{name: chunks[name] for name in _DOCUMENT_KEY},
            "start": chunk_starts + starts,
            "stop": chunk_starts + stops,
        }
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in spans for boundary in (span["start"], span["stop"])),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(
        [
            remove_from_text(text.as_py(), spans.as_py())
            for text, spans in zip(texts, removed)
        ],
        texts.type,
    )
