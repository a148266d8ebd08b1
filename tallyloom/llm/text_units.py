"""Text segmentation and hashing for duplicate detection.

Each unit is a row of ``FIELDS``. Its ``start`` and ``size`` are measured in code points of the original text.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.batches import lengths_to_offsets
from tallyloom.llm.shingles import window_hashes

FIELDS = ("digest", "start", "size", "n_words")
# Unit delimiters. Each unit includes its trailing delimiter, so concatenating the units reproduces the text.
UNIT_ENDS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "sentence": re.compile(r"[\n.!?。！？](?:(?<![.!?])|(?=\s))\s*"),
}
# Unicode has no whitespace above U+3000, so the last entry covers all higher code points.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


def delimited_units(text: str, unit: str) -> np.ndarray:
    """Split a text into hashed paragraphs, lines or sentences, skipping blank ones."""
    boundaries = [
        0,
        *(match.end() for match in UNIT_ENDS[unit].finditer(text)),
        len(text),
    ]
    units = [
        (_digest(" ".join(words)) - 2**63, start, end - start, len(words))
        for start, end in pairwise(boundaries)
        if (words := _normalise_text(text[start:end]).split())
    ]
    return np.array(units, np.int64).reshape(-1, len(FIELDS))


def anchored_units(
    texts: list[str], n_words: int, passage_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's content-defined shingles of ``n_words``, independent of line and sentence boundaries.

    The minimum-hash shingle is selected from each window of ``passage_words`` (winnowing; Schleimer, Wilkerson
    and Aiken, 2003). Identical passages select the same shingle, and overlapping passages usually do.
    """
    word_hashes, word_starts = _hash_words(" ".join(texts))
    shingle_hashes = window_hashes(word_hashes, n_words).view(np.int64)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    for text, text_start, (first_word, end_word) in zip(
        texts, text_starts, pairwise(np.searchsorted(word_starts, text_starts))
    ):
        if end_word - first_word < passage_words:
            yield np.empty((0, len(FIELDS)), np.int64)
            continue
        text_hashes = shingle_hashes[first_word : end_word - n_words + 1]
        min_offsets = sliding_window_view(
            text_hashes, passage_words - n_words + 1
        ).argmin(axis=1)
        indices = np.unique(min_offsets + np.arange(len(min_offsets)))
        # In a run of one repeated word, all hashes tie. Non-overlapping shingles give the same coverage.
        indices = indices[
            np.append(True, np.diff(text_hashes[indices]) != 0)
            | (np.diff(indices // n_words, prepend=-1) > 0)
        ]
        starts = np.append(word_starts[first_word:end_word] - text_start, len(text))
        yield np.column_stack(
            [
                text_hashes[indices],
                starts[indices],
                starts[indices + n_words] - starts[indices],
                np.full(len(indices), n_words),
            ]
        )


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalised word and its start offset in the text."""
    in_word = ~_IS_SPACE.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
    words = pa.array(text.split(), pa.string()).dictionary_encode()
    hashes = np.fromiter(
        (_digest(_normalise_text(word)) for word in words.dictionary.to_pylist()),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], starts


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())
