"""Helpers for vectorised, memory-bounded processing of Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 64
_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    separator_set = set(separators)
    return bytes(
        _SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``terms[codes[bounds[i]:bounds[i + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Split non-null texts into lowercase words without allocating a Python object per word."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    normalized = np.frombuffer(
        b" ".join([*raw, b""]).translate(translation_table), np.uint8
    )
    is_word_byte = normalized != _SPACE
    word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized[is_word_byte]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw])
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    slice_ids = lengths_to_offsets(weights)[:-1] // limit
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_slices(texts: pa.Array | pa.ChunkedArray, n_bytes: int) -> Iterator[slice]:
    """Group non-null texts into slices of about ``n_bytes``. Individual texts are never split."""
    return slices_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, n_bytes)


def text_blocks(batches: Iterable[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Rebatch a partition into tables with about ``n_bytes`` of ``text`` each."""
    chunks, size = [], 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], max(1, n_bytes // 8)):
            chunks.append(batch[row_slice])
            size += chunks[-1].nbytes + _ROW_BYTES * len(chunks[-1])
            if size >= n_bytes:
                yield pa.Table.from_batches(chunks)
                chunks, size = [], 0
    if chunks:
        yield pa.Table.from_batches(chunks)


def list_array(values: np.ndarray, lengths) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def release_memory_after(results: Iterable) -> Iterator:
    """Yield all results, then release unused memory so an idle Python worker does not tie up executor memory."""
    yield from results
    release_memory()


def release_memory() -> None:
    """Return unused memory held by the Arrow and C allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
