"""A persistent positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and has its own posting
lists. Building it requires no shuffle, and segment size bounds the posting list of even the most frequent term.
A token is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    PUNCTUATION_TRANSLATION,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory_after,
    slices_by_weight,
    split_words,
    text_blocks,
)
from tallyloom.llm.columns import ascii_lower, sanitize_text
from tallyloom.workspace import scratch_table_and_measure

# Positions are relative to the segment and delta-encoded as gaps. The empty term never matches a token, so its
# row stores the segment's document metadata: ids in ``doc_ids`` and lengths in ``gaps``.
_SCHEMA = "segment bigint, term string, gaps array<int>, doc_ids array<bigint>"
_DOCUMENTS_TERM = ""
_MATCH_SCHEMA = (
    "segment bigint, doc int, doc_id bigint, phrase string, start bigint, end bigint"
)

_SEGMENT_BYTES = 8 << 20
_QUERY_BYTES = 16 << 20
_CANDIDATES_PER_BATCH = 500_000
_SENTINEL_POSITION = 2**31


def index_words(column: str) -> Column:
    """Tokenize a text column using the same rules as the index."""
    token_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return F.regexp_extract_all(
        ascii_lower(sanitize_text(column)), F.lit(token_pattern), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Positional inverted index. Documents are identified by ``segment`` and the segment-local ordinal ``doc``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = _SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every token in ``text`` and write to a new path. Each row is a document, regardless of its id."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        postings = texts.mapInArrow(
            lambda batches: release_memory_after(
                _build_postings(batches, segment_bytes)
            ),
            _SCHEMA,
        )
        postings.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by ``build``."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``doc``, ``doc_id`` and ``n_words`` of every indexed document."""
        doc_metadata = self.postings.filter(F.col("term") == _DOCUMENTS_TERM)
        entries = doc_metadata.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, gaps)) AS (doc, entry)"
        )
        return entries.selectExpr(
            "segment", "doc", "entry.doc_ids AS doc_id", "bigint(entry.gaps) AS n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, query_bytes: int = _QUERY_BYTES
    ) -> DataFrame:
        """Find all in-order matches of each ``phrase``, allowing at most ``slop`` intervening tokens.

        Each match has the document, the ``phrase``, and the token offsets ``start`` (zero-based) and ``end``
        (exclusive, earliest possible). Phrases without tokens never match. Phrases are deduplicated and
        broadcast in blocks of about ``query_bytes``, and each block is searched against every segment.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, but is {slop}")
        distinct_phrases = phrases.select(
            sanitize_text("phrase").alias("phrase")
        ).distinct()
        materialized, n_bytes = scratch_table_and_measure(
            distinct_phrases, F.sum(F.octet_length("phrase") + 64)
        )
        n_blocks = max(1, math.ceil((n_bytes or 0) / query_bytes))
        blocks = (
            materialized.filter(F.pmod(F.xxhash64("phrase"), n_blocks) == block)
            for block in range(n_blocks)
        )
        return reduce(
            DataFrame.union, (self._search_block(block, slop) for block in blocks)
        )

    def _search_block(self, block: DataFrame, slop: int) -> DataFrame:
        phrases = block.toArrow()["phrase"].combine_chunks()
        query = block.sparkSession.sparkContext.broadcast(
            (phrases, *_group_phrases_by_length(phrases))
        )
        terms = block.select(F.explode(index_words("phrase")).alias("term"))
        lookup_terms = terms.union(block.select(F.lit(_DOCUMENTS_TERM))).distinct()

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return release_memory_after(
                _search_segment(
                    pa.Table.from_batches(list(batches)), *query.value, slop
                )
            )

        posting_lists = self.postings.join(
            F.broadcast(lookup_terms), "term", "left_semi"
        )
        return posting_lists.groupBy("segment").applyInArrow(
            search_segment, _MATCH_SCHEMA
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, block in enumerate(text_blocks(batches, segment_bytes), first_segment):
        terms, term_ids, doc_offsets = split_words(
            block["text"], PUNCTUATION_TRANSLATION
        )
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        counts = np.bincount(term_ids)
        gaps = np.diff(positions, prepend=np.int32(0))
        list_starts = lengths_to_offsets(counts)[:-1]
        gaps[list_starts] = positions[list_starts]
        yield pa.record_batch(
            {
                "segment": np.full(1 + len(terms), segment),
                "term": pa.concat_arrays(
                    [pa.array([_DOCUMENTS_TERM]), terms.cast(pa.string())]
                ),
                "gaps": list_array(
                    np.append(np.diff(doc_offsets).astype(np.int32), gaps),
                    [len(block), *counts],
                ),
                "doc_ids": list_array(
                    block["doc_id"].combine_chunks(), [len(block)] + [0] * len(terms)
                ),
            }
        )


def _group_phrases_by_length(
    phrases: pa.Array,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the query vocabulary and a (phrase indices, term id matrix) pair for each phrase length."""
    terms, term_ids, offsets = split_words(phrases, PUNCTUATION_TRANSLATION)
    groups = defaultdict(list)
    for phrase_id, length in enumerate(np.diff(offsets).tolist()):
        if length:
            groups[length].append(phrase_id)
    matrices = [
        (np.array(rows), term_ids[offsets[rows, None] + np.arange(n)])
        for n, rows in groups.items()
    ]
    return terms.cast(pa.string()), matrices


class _Postings:
    """One segment's posting lists, stored as a single sorted array of packed (term id, position) keys."""

    def __init__(self, lists: pa.Table, terms: pa.Array):
        term_ids = (
            pc.index_in(lists["term"].cast(pa.string()), terms)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = pc.list_value_length(lists["gaps"]).to_numpy()
        prefix_sums = lengths_to_offsets(pc.list_flatten(lists["gaps"]).to_numpy())
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
        )
        self.keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[term_ids] = lengths
        self.firsts = lengths_to_offsets(self.counts)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated position lists of the given terms."""
        return (
            self.keys[concat_ranges(self.firsts[term_ids], self.counts[term_ids])]
            & 0xFFFFFFFF
        )

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``_SENTINEL_POSITION`` if there is none."""
        base = term_ids.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + positions)] - base,
            _SENTINEL_POSITION,
        )


def _search_segment(
    rows: pa.Table, phrases: pa.Array, terms: pa.Array, matrices: list, slop: int
) -> Iterator[pa.RecordBatch]:
    metadata = rows.filter(pc.equal(rows["term"], _DOCUMENTS_TERM))
    doc_ids = metadata["doc_ids"][0].values
    doc_offsets = lengths_to_offsets(metadata["gaps"][0].values.to_numpy())
    postings = _Postings(
        rows.filter(pc.not_equal(rows["term"], _DOCUMENTS_TERM)), terms
    )
    for phrase_ids, matrix in matrices:
        min_counts = postings.counts[matrix].min(axis=1)
        candidate_rows = np.flatnonzero(min_counts)
        for batch_slice in slices_by_weight(
            min_counts[candidate_rows] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase, start, end = _intersect_postings(
                postings, matrix[candidate_rows[batch_slice]], slop
            )
            doc = np.searchsorted(doc_offsets, start, side="right") - 1
            within_doc = end <= doc_offsets[doc + 1]
            phrase = phrase[within_doc]
            start = start[within_doc]
            end = end[within_doc]
            doc = doc[within_doc]
            yield pa.record_batch(
                {
                    "segment": np.full(len(doc), metadata["segment"][0].as_py()),
                    "doc": doc.astype(np.int32),
                    "doc_id": doc_ids.take(doc),
                    "phrase": phrases.take(
                        phrase_ids[candidate_rows[batch_slice]][phrase]
                    ),
                    "start": start - doc_offsets[doc],
                    "end": end - doc_offsets[doc],
                }
            )


def _intersect_postings(
    postings: _Postings, matrix: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of every match, given a term id matrix with one phrase per row.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase. The remaining
    posting lists, rarest first, prune candidates whose term does not occur within the slop window.
    """
    by_rarity = np.argsort(postings.counts[matrix], axis=1, kind="stable")
    rarest_terms = matrix[np.arange(len(matrix)), by_rarity[:, 0]]
    phrase = np.repeat(np.arange(len(matrix)), postings.counts[rarest_terms])
    start = postings.positions(rarest_terms) - by_rarity[phrase, 0]
    candidates = np.sort(
        phrase[:, None] << 32 | np.maximum(start[:, None] - np.arange(slop + 1), 0),
        axis=None,
    )
    phrase, start = np.divmod(candidates[np.diff(candidates, prepend=-1) > 0], 1 << 32)

    for offsets in by_rarity.T[1:]:
        min_position = start + offsets[phrase]
        within_slop = (
            postings.seek(matrix[phrase, offsets[phrase]], min_position)
            <= min_position + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]

    # The slop check does not guarantee term order, so verify the few remaining candidates from left to right.
    end = start
    for term_ids in matrix.T:
        end = postings.seek(term_ids[phrase], end) + 1
    is_match = (postings.seek(matrix[phrase, 0], start) == start) & (
        end - start <= matrix.shape[1] + slop
    )
    return phrase[is_match], start[is_match], end[is_match]
