"""Vectorized operations on Arrow batches of text, run on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Lowercases A-Z, preserves digits and non-ASCII bytes, and maps all other non-letter bytes to spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_SLICE_BYTES = 1 << 18
_EXCERPT_BATCH_SIZE = 1 << 13
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to small slices of each batch. Null texts are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_batch_slices(texts)]
        )

    return apply_in_slices(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python: nulls become empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of at most ``target_bytes`` plus one text, to bound memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def excerpts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract byte ranges of ``data`` into a binary array. Ranges may overlap."""
    lengths = stops - starts
    batches = [
        slice(start, start + _EXCERPT_BATCH_SIZE)
        for start in range(0, len(starts), _EXCERPT_BATCH_SIZE)
    ]
    gathered = b"".join(
        data[concat_ranges(starts[batch], lengths[batch])].tobytes()
        for batch in batches
    )
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(gathered)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Compute a fast element-wise 64-bit hash of unsigned arrays. It can collide, so a match is not equality."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        hashes ^= array
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return hashes


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII characters other than letters, marks and numbers with spaces."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, normalized and split into words using ``WORD_TRANSLATION_TABLE``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        delimited, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(
            delimited.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8
        )
        starts, stops = (
            np.flatnonzero(np.diff(data != 0x20, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, stops, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        windows = sliding_uint64_view(self.data)
        lengths = self.stops - self.starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefixes = windows[self.starts]
        suffixes = windows[np.maximum(self.stops - 8, self.starts)]
        return hash_arrays(
            prefixes << excess_bits, lengths.astype(np.uint64), suffixes << excess_bits
        )

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``prefix_bytes`` (at most 8) and the hashes of their prefixes."""
        indices = np.flatnonzero(self.stops - self.starts > prefix_bytes)
        return indices, hash_arrays(
            sliding_uint64_view(self.data)[self.starts[indices]]
            & np.uint64((1 << 8 * prefix_bytes) - 1)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
