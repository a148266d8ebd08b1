"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

A word is a match of the split pattern. One row per occurrence would shuffle many times the corpus size and skew
on hot keys such as " the", so words are deduplicated first. Each block of documents is dictionary-encoded as its
distinct words and a layout holding the dictionary index (slot) at each position. Only the distinct words are
shuffled globally; their token ids are joined back to the block and expanded into document order.
"""

import base64
import heapq
import math
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory_after,
    slices_by_weight,
    text_blocks,
)
from tallyloom.llm.columns import sanitize_text
from tallyloom.settings import task_count
from tallyloom.workspace import scratch_table_and_measure

Ranks = Mapping[bytes, int]

# The pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size is capped. The largest public ones are a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20

_BLOCK_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_WORDS_PER_BUCKET = 200_000
_WORDS_PER_BATCH = 200_000
# This byte never occurs in valid UTF-8, so it is a safe word delimiter.
_WORD_SEPARATOR = b"\xff"
_OVERFLOW_MARKER = 255


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file, which has one base64 token and rank per line."""
    with open(path, "rb") as lines:
        fields = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = _BLOCK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each document's ``text``, returning ``doc_id`` and token ``ids`` without special tokens.

    ``with_decoded`` adds the output of ``decode`` without sending the ids to a second Python worker.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null or empty text
    yields no ids, and texts and words are never truncated. Other columns are ignored, and empty input
    produces an empty result.
    """
    _validate_ranks(ranks)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    pretokenized = texts.mapInArrow(
        lambda batches: release_memory_after(
            _split_blocks(batches, pattern, block_bytes)
        ),
        "doc_ids array<bigint>, lengths binary, layout binary, words binary, n_words bigint",
    )
    with_block_ids = pretokenized.withColumn("block", F.monotonically_increasing_id())
    blocks, n_words = scratch_table_and_measure(with_block_ids, F.sum("n_words"))

    n_buckets = max(
        4 * task_count(spark), math.ceil((n_words or 0) / _WORDS_PER_BUCKET)
    )
    bucketed_words = blocks.select("block", "words").mapInArrow(
        lambda batches: release_memory_after(_hash_partition_words(batches, n_buckets)),
        "bucket bigint, block bigint, slots binary, words binary",
    )
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return release_memory_after(_encode_bucket(batches, broadcast_ranks.value))

    encoded = bucketed_words.groupBy("bucket").applyInArrow(
        encode_bucket, "block bigint, slots binary, lengths binary, ids binary"
    )

    tokens = _broadcast_token_table(spark, ranks) if with_decoded else None

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_after(
            _reassemble(pa.Table.from_batches(list(batches)))
        ):
            yield (
                batch.append_column("decoded", _decode(batch["ids"], tokens.value))
                if with_decoded
                else batch
            )

    combined = blocks.select("block", "doc_ids", "lengths", "layout").unionByName(
        encoded, allowMissingColumns=True
    )
    schema = "doc_id bigint, ids array<int>" + ", decoded binary" * with_decoded
    return combined.groupBy("block").applyInArrow(reassemble, schema)


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated token bytes, preserving other columns.

    Each task joins the ids to the broadcast token table one batch of documents at a time, which avoids
    exploding to one row per token. Null or empty ``ids`` decode to empty bytes, an existing ``decoded`` column
    is overwritten, and an out-of-vocabulary id fails the job.
    """
    _validate_ranks(ranks)
    tokens = _broadcast_token_table(encoded.sparkSession, ranks)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(ids, tokens.value)

    return encoded.withColumn("decoded", decode_ids("ids")).drop("ids")


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids by merging the lowest-rank adjacent pair, leftmost first, until no pair is a token."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The token starting at byte i ends at end_of[i], and the token ending at byte j starts at start_of[j].
    end_of = list(range(1, size + 2))
    start_of = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_of[start]
        if not middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start and (candidate := word[start_of[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[candidate], start_of[start], end))
        if end < size and (candidate := word[start : end_of[end]]) in ranks:
            heapq.heappush(heap, (ranks[candidate], start, end_of[end]))
    return [ranks[word[start:end]] for start, end in enumerate(end_of[:size]) if end]


def _validate_ranks(ranks: Ranks) -> None:
    if sum(len(token) + 8 for token in ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"A vocabulary may take {MAX_VOCABULARY_BYTES} bytes at most")
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )


def _split_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenise text in small chunks, so each block is held as compact arrays rather than Python strings."""
    find_words = regex.compile(pattern).findall
    doc_ids, lengths, chunks, size = [], [], [], 0
    for texts in text_blocks(batches, min(block_bytes, _SLICE_BYTES)):
        words = [find_words(text) for text in texts["text"].to_pylist()]
        doc_ids += texts["doc_id"].to_pylist()
        lengths += map(len, words)
        chunks.append(
            pa.array(list(chain.from_iterable(words)), pa.binary()).dictionary_encode()
        )
        size += texts.nbytes
        if size >= block_bytes:
            yield _build_block_row(doc_ids, lengths, chunks)
            doc_ids, lengths, chunks, size = [], [], [], 0
    if doc_ids:
        yield _build_block_row(doc_ids, lengths, chunks)


def _build_block_row(
    doc_ids: list, lengths: list[int], chunks: list[pa.DictionaryArray]
) -> pa.RecordBatch:
    """Build one row with the block's distinct words and the dictionary index of the word at each position."""
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in chunks]
    ).dictionary_encode()
    counts = np.bincount(
        merged.indices, np.concatenate([np.bincount(chunk.indices) for chunk in chunks])
    )
    # The layout compresses best with the most frequent words first; the dictionary, in alphabetical order.
    sort_keys = [("count", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"count": counts, "word": merged.dictionary}), sort_keys
    )
    slots = np.argsort(order).astype(np.int32)[merged.indices]
    starts = lengths_to_offsets([len(chunk.dictionary) for chunk in chunks])
    layout = np.concatenate(
        [slots[start:][chunk.indices] for start, chunk in zip(starts, chunks)]
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [_pack_numbers(lengths)],
            "layout": [_pack_numbers(layout)],
            "words": [_pack_words(merged.dictionary.take(order))],
            "n_words": [len(order)],
        }
    )


def _hash_partition_words(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words so that identical words from all blocks go to the same bucket."""
    for block, packed in _rows(batches, "block", "words"):
        words = _unpack_words(packed)
        buckets = (
            np.fromiter((zlib.crc32(word.as_py()) for word in words), np.int64)
            % n_buckets
        )
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        slots_by_bucket = np.split(
            np.argsort(buckets, kind="stable"), lengths_to_offsets(sizes)[1:-1]
        )
        if len(words):
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "block": [block] * len(bucket_ids),
                    "slots": [
                        _pack_numbers(np.diff(slots, prepend=0))
                        for slots in slots_by_bucket
                    ],
                    "words": [
                        _pack_words(words.take(slots)) for slots in slots_by_bucket
                    ],
                }
            )


def _encode_bucket(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for each block's words in this bucket, encoding each distinct word once."""
    cache: dict[bytes, list[int]] = {}
    for block, slots, packed in _rows(batches, "block", "slots", "words"):
        words = _unpack_words(packed).to_pylist()
        cache.update(
            {word: merge_bytes(word, ranks) for word in words if word not in cache}
        )
        ids = [cache[word] for word in words]
        yield pa.record_batch(
            {
                "block": [block],
                "slots": [slots],
                "lengths": [_pack_numbers([len(token_ids) for token_ids in ids])],
                "ids": [
                    _pack_numbers(
                        [token_id for token_ids in ids for token_id in token_ids]
                    )
                ],
            }
        )


def _reassemble(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from the block's layout row and the encoded words from all buckets."""
    block = rows.filter(rows["layout"].is_valid())
    encoded = rows.filter(rows["layout"].is_null())
    slots, lengths, ids = (
        map(_unpack_numbers, encoded[name].to_pylist())
        for name in ("slots", "lengths", "ids")
    )
    empty = np.empty(0, np.int32)
    slot_order = np.argsort(np.concatenate([empty, *map(np.cumsum, slots)]))
    lengths = np.concatenate([empty, *lengths])
    ids = np.concatenate([empty, *ids])
    slot_starts = lengths_to_offsets(lengths)[slot_order]
    slot_lengths = lengths[slot_order]

    doc_ids = block["doc_ids"][0].values
    n_words, layout = (
        _unpack_numbers(block[name][0].as_py()) for name in ("lengths", "layout")
    )
    doc_offsets = lengths_to_offsets(n_words)
    for doc_slice in slices_by_weight(n_words, _WORDS_PER_BATCH):
        word_slots = layout[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]]
        n_ids = np.diff(
            lengths_to_offsets(slot_lengths[word_slots])[
                lengths_to_offsets(n_words[doc_slice])
            ]
        )
        ordered_ids = ids[
            concat_ranges(slot_starts[word_slots], slot_lengths[word_slots])
        ]
        yield pa.record_batch(
            {"doc_id": doc_ids[doc_slice], "ids": list_array(ordered_ids, n_ids)}
        )


def _broadcast_token_table(spark: SparkSession, ranks: Ranks) -> Broadcast:
    table = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "token": pa.array(ranks.keys())}
    )
    return spark.sparkContext.broadcast(table)


def _decode(ids: pa.ListArray, table: pa.Table) -> pa.Array:
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    doc_slices = slices_by_weight(lengths, 4 * _WORDS_PER_BATCH)
    return pa.concat_arrays(
        [
            _join_tokens(ids[doc_slice], lengths[doc_slice], table)
            for doc_slice in doc_slices
        ]
    )


def _join_tokens(ids: pa.ListArray, lengths: np.ndarray, table: pa.Table) -> pa.Array:
    """Hash-join a batch of token ids to the token table and concatenate the bytes for each document."""
    flat_ids = ids.flatten()
    matches = pc.index_in(flat_ids, table["id"])
    if matches.null_count:
        raise ValueError(f"No token has the id {flat_ids.filter(matches.is_null())[0]}")
    return pc.binary_join(
        list_array(table["token"].combine_chunks().take(matches), lengths), b""
    )


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*(batch[name] for name in columns)):
            yield tuple(value.as_py() for value in values)


def _pack_numbers(numbers) -> bytes:
    """Compress mostly small integers as a count header, one byte per value, and byte planes for overflow values."""
    numbers = np.asarray(numbers, "<i4")
    byte_planes = numbers[numbers >= _OVERFLOW_MARKER].view(np.uint8).reshape(-1, 4).T
    clipped = np.minimum(numbers, _OVERFLOW_MARKER).astype(np.uint8)
    return len(numbers).to_bytes(4, "little") + zstandard.compress(
        clipped.tobytes() + byte_planes.tobytes(), 1
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed[4:]), np.uint8)
    clipped, byte_planes = np.split(data, [int.from_bytes(packed[:4], "little")])
    numbers = clipped.astype(np.int32)
    numbers[clipped == _OVERFLOW_MARKER] = np.frombuffer(
        byte_planes.reshape(4, -1).T.tobytes(), "<i4"
    )
    return numbers


def _pack_words(words: pa.Array) -> bytes:
    delimited = pc.binary_join_element_wise(words, b"", _WORD_SEPARATOR)
    return zstandard.compress(
        pc.binary_join(list_array(delimited, [len(words)]), b"")[0].as_py()
    )


def _unpack_words(packed: bytes) -> pa.Array:
    return pc.split_pattern(zstandard.decompress(packed), _WORD_SEPARATOR).values[:-1]
