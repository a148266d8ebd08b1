"""Build shingle sets and compute their exact Jaccard similarity in tiles of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    WHITESPACE_TRANSLATION,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    text_blocks,
)
from tallyloom.operators.aggregates import sum_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import HotKeys, join_summary
from tallyloom.settings import task_count
from tallyloom.workspace import scratch_table, scratch_table_and_measure

SLICE_BYTES = 2 << 20
# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fixed per-document overhead, in shingles, so the number of documents per tile is also bounded.
_DOCUMENT_SHINGLES = 200
# Above this many probe parts, counting a pool's shingles is far cheaper than comparing its tiles.
_CROWDED_PARTS = 4
_RARE_SHINGLE_MAX_DOCS = 32
_TILE_KEY_COLUMNS = ["pool", "row", "column"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard index of their ``n_words``-shingles is at least ``percent``.

    ``tile_shingles`` is the size of one side of a tile; it bounds memory use and does not affect results.
    """

    n_words: int = 5
    percent: int = 75
    tile_shingles: int = 250_000


def window_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``n_words`` words."""
    hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Texts of 1 to ``n_words`` words have one shingle."""
    terms, codes, offsets = split_words(texts, WHITESPACE_TRANSLATION)
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64
    )
    # Zero-pad each text so that shingles never cross into the next text and short texts fill a shingle.
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = term_hashes[codes]
    hashes = window_hashes(padded, n_words)
    for start, length in zip(starts.tolist(), lengths.tolist()):
        shingles = np.sort(
            hashes[start : start + max(length - n_words + 1, min(length, 1))]
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def verified_links(
    pools: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``src``-``dst`` edges that connect each ``probe`` to the similar members of its ``pool``.

    ``pools`` has columns ``pool``, ``id``, ``n_shingles`` and ``probe``; ``texts`` has ``id`` and ``text``.
    Full shingle sets are compared without materialising a row per pair: each pool's probes and non-probes are
    hash-partitioned into parts, and each tile compares two parts and emits a spanning forest of its matches.
    """
    with_counts, max_probe_parts = _with_part_counts(pools, config)
    if (max_probe_parts or 0) > _CROWDED_PARTS:
        is_large = F.col("probe_parts") > _CROWDED_PARTS
        large, small = (
            with_counts.filter(condition).select(*pools.columns)
            for condition in (is_large, ~is_large)
        )
        with_counts, _ = _with_part_counts(
            small.unionByName(_split_large_pools(large, texts, config)), config
        )
    assignments = with_counts.filter("probe_parts > 0").selectExpr(
        "pool",
        "id",
        "if(probe, pmod(xxhash64(id), probe_parts), probe_parts + pmod(xxhash64(id), other_parts)) AS part",
        "if(probe, probe_parts + other_parts, probe_parts) AS n_partners",
    )
    tiled = (
        assignments.join(never_broadcast(texts), "id")
        .selectExpr("*", "explode(sequence(0, n_partners - 1)) AS partner")
        .selectExpr(
            "pool",
            "least(part, partner) AS row",
            "greatest(part, partner) AS column",
            "part",
            "id",
            "text",
        )
    )
    # Tiles are compute-heavy relative to their byte size, so Spark must not coalesce small partitions here.
    partitioned = tiled.repartition(
        task_count(pools.sparkSession), *_TILE_KEY_COLUMNS
    ).sortWithinPartitions(*_TILE_KEY_COLUMNS, "part", "id")
    return partitioned.mapInArrow(
        lambda batches: _link_tiles(batches, config), "src bigint, dst bigint"
    )


def _with_part_counts(
    pools: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int | None]:
    """Return the pools with their probe and non-probe part counts added, and the maximum probe part count."""
    pools = scratch_table(pools)
    weight = F.col("n_shingles") + _DOCUMENT_SHINGLES
    probe_parts, other_parts = (
        F.ceil(
            F.sum(F.when(F.col("probe") == is_probe, weight).otherwise(0))
            / config.tile_shingles
        )
        for is_probe in (True, False)
    )
    sizes, max_size, max_probe_parts = scratch_table_and_measure(
        pools.groupBy("pool").agg(
            F.count("*").alias("n"),
            probe_parts.alias("probe_parts"),
            other_parts.alias("other_parts"),
        ),
        F.max("n"),
        F.max("probe_parts"),
    )
    return (
        HotKeys.given(sizes, ["pool"], "n", max_size).join(
            pools, never_broadcast(sizes), ["pool"]
        ),
        max_probe_parts,
    )


def _split_large_pools(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split large pools, such as pages sharing a template, into smaller ones without losing any edges.

    Members that share a shingle that is rare in their pool form a sub-pool, keyed by the first member containing
    it. All other pairs share only common shingles. A member therefore stays in the original pool only if matching
    on all its common shingles would meet the threshold, assuming a match with the pool's lowest ratio of rare
    to common shingles.
    """
    with_text = (
        members.select("pool", "id")
        .distinct()
        .join(never_broadcast(texts), "id")
        .select("pool", "id", "text")
    )
    shingled = with_text.mapInArrow(
        lambda batches: _to_shingle_sets(batches, config.n_words),
        "pool bigint, id bigint, shingles array<bigint>",
    )
    sets = scratch_table(
        shingled.selectExpr(
            "*",
            "monotonically_increasing_id() AS member",
            "bigint(size(shingles)) AS n_shingles",
        )
    )
    exploded = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    doc_freqs = exploded.groupBy("pool", "shingle").agg(
        F.count("*").alias("n"), F.min("member").alias("first")
    )
    rare = join_summary(exploded, doc_freqs, ["pool", "shingle"], "n").filter(
        F.col("n") <= _RARE_SHINGLE_MAX_DOCS
    )
    rare_counts = scratch_table(
        rare.groupBy("pool", "id", "member", "n_shingles", "first").agg(
            F.count("*").alias("n_rare"), F.bool_or(F.col("n") > 1).alias("is_shared")
        )
    )

    common_counts = (
        sets.drop("shingles")
        .join(
            never_broadcast(sum_by_key(rare_counts, ["member"], "n_rare", "n_rare")),
            "member",
            "left",
        )
        .selectExpr(
            "pool", "id", "n_shingles", "n_shingles - coalesce(n_rare, 0) AS n_common"
        )
        .filter("n_common > 0")
    )
    pool_stats = common_counts.groupBy("pool").agg(
        F.count("*").alias("n"), F.expr("min(n_shingles / n_common - 1) AS least_rare")
    )
    max_similarity = F.expr(
        "100 * n_common / (n_shingles + floor(n_common * least_rare))"
    )
    candidates = join_summary(common_counts, pool_stats, ["pool"], "n").filter(
        max_similarity >= config.percent
    )
    sub_pools = rare_counts.filter("is_shared").selectExpr(
        "xxhash64(pool, first) AS pool", "id", "n_shingles", "true AS probe"
    )
    return members.join(
        never_broadcast(candidates), ["pool", "id"], "left_semi"
    ).unionByName(sub_pools)


def _to_shingle_sets(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, SLICE_BYTES):
        sets = list(shingle_sets(block["text"], n_words))
        shingle_lists = list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )
        yield from block.drop_columns("text").combine_chunks().append_column(
            "set", shingle_lists
        ).to_batches()


def _link_tiles(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    edges = []
    for (_, row, column), members in groupby(
        _iter_tile_members(batches, config.n_words), itemgetter(0)
    ):
        _, parts, ids, sets = zip(*members)
        pairs = _spanning_pairs(sets, parts.count(row), row == column, config.percent)
        edges.extend((ids[probe], ids[match]) for probe, match in pairs)
        if len(edges) >= 10_000:
            yield _links_to_batch(edges)
            edges = []
    yield _links_to_batch(edges)


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple]:
    for block in text_blocks(batches, SLICE_BYTES):
        tile_keys = zip(*(block[name].to_pylist() for name in _TILE_KEY_COLUMNS))
        sets = shingle_sets(block["text"], n_words)
        yield from zip(
            tile_keys, block["part"].to_pylist(), block["id"].to_pylist(), sets
        )


def _spanning_pairs(
    sets: tuple, n_probes: int, is_diagonal: bool, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sets, skipping pairs already in the same connected component.

    The first ``n_probes`` sets are compared with the rest, or with each other in a diagonal tile.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_probe = np.zeros(len(distinct), np.int32)
    components = np.arange(len(sets))
    for probe, (start, end) in enumerate(pairwise(offsets[: n_probes + 1])):
        first = probe + 1 if is_diagonal else n_probes
        in_probe[codes[start:end]] = 1
        overlap = np.diff(
            lengths_to_offsets(in_probe[codes[offsets[first] :]])[
                offsets[first:] - offsets[first]
            ]
        )
        in_probe[codes[start:end]] = 0
        is_similar = (overlap > 0) & (
            100 * overlap >= min_percent * (sizes[probe] + sizes[first:] - overlap)
        )
        matches = first + np.flatnonzero(
            is_similar & (components[first:] != components[probe])
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from ((probe, match) for match in matches[first_indices])


def _links_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"src": src, "dst": dst})
