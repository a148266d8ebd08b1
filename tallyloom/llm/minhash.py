"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets several half keys, each built from a few minhashes. Every pair of half keys forms its key
in one hash table. Documents that share a key are candidates, and are linked only if their full shingle sets
are similar. Pairs within a bucket are never enumerated, since a skewed bucket may hold much of the corpus:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Pick a leader for each bucket and compare each document with the leader it shares the most buckets with.
   This connects most of a near-duplicate cluster with one comparison per member.
3. If a leader's buckets still have members outside its component, compare them with all of that component's
   leaders and bucket members they may share a bucket with. This covers every remaining candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import list_array, text_blocks
from tallyloom.llm.columns import sanitize_text
from tallyloom.llm.selection import select_documents
from tallyloom.llm.shingles import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    SimilarityConfig,
    shingle_sets,
    verified_links,
)
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import join_summary
from tallyloom.workspace import scratch_table


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``n_halves`` half keys of ``half_width`` minhashes each.

    The defaults give 276 tables with 6-minhash keys from only 72 minhashes; independent bands would need 1,656.
    """

    n_halves: int = 24
    half_width: int = 3
    seed: int = 0

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that a pair shares no key: by default 4e-5 at Jaccard 0.75 and 1e-6 at 0.8."""
        collision_prob = jaccard**self.half_width
        return (1 - collision_prob) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * collision_prob
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the cluster. Text is split on ASCII whitespace, ASCII-lowercased and
    never truncated. Null or blank text is never linked. Rows with the same ``doc_id`` are treated as one
    document with the links of all its texts. Rows with a null id are kept and have no component. Other columns
    are ignored, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketches = scratch_table(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, similarity.n_words, banding),
            "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>",
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = scratch_table(
        _find_exact_duplicates(valid_sketches.select("doc_id", "digest"))
    )
    representatives = valid_sketches.join(
        never_broadcast(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )
    doc_leaders = scratch_table(_bucket_leaders(_lsh_table_keys(representatives)))
    candidates = select_documents(texts, doc_leaders.selectExpr("id AS doc_id"))
    candidates = scratch_table(candidates.toDF("id", "text").distinct())

    clusters = scratch_table(
        connected_components(
            verified_links(_build_leader_pools(doc_leaders), candidates, similarity)
        )
    )
    cross_links = verified_links(
        _build_cross_component_pools(doc_leaders, clusters), candidates, similarity
    )
    links = cross_links.union(clusters).union(
        exact_duplicates.select("doc_id", "original")
    )
    components = never_broadcast(
        connected_components(links).toDF("doc_id", "component")
    )

    component = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], n_words: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    n_hashes = banding.n_halves * banding.half_width
    multipliers, offsets = np.random.default_rng(banding.seed).integers(
        2**32, size=(2, n_hashes, 1), dtype=np.uint32
    )
    multipliers |= 1
    for block in text_blocks(batches, SLICE_BYTES):
        doc_shingles = list(shingle_sets(block["text"], n_words))
        minhashes = np.array(
            [_minhashes(shingles, multipliers, offsets) for shingles in doc_shingles],
            np.uint64,
        )
        # Seed each half key with its index so that it can only match half keys at the same index.
        half_keys = np.arange(banding.n_halves, dtype=np.uint64)
        for values in np.split(minhashes, banding.half_width, axis=1):
            half_keys = half_keys * HASH_MULTIPLIER + values
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].combine_chunks(),
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in doc_shingles
                ],
                "halves": list_array(
                    half_keys.view(np.int64).ravel(),
                    [banding.n_halves] * len(doc_shingles),
                ),
            }
        )


def _minhashes(
    shingles: np.ndarray,
    multipliers: np.ndarray,
    offsets: np.ndarray,
    chunk_size: int = 4096,
) -> np.ndarray:
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), chunk_size):
        permuted = multipliers * shingles[start : start + chunk_size].astype(np.uint32)
        permuted += offsets
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an ``original`` document with a smaller id."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    members = join_summary(digests, groups.filter("n > 1"), ["digest"], "n")
    return members.filter("doc_id != original").drop("n")


def _lsh_table_keys(sketches: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``key`` in every LSH table where it could collide with another document.

    A key containing a unique half key cannot collide, so most documents need no keys at all.
    ``centrality`` sums the document counts of the remaining, shared half keys. It is highest for the source
    text from which a cluster's variants were derived.
    """
    half_keys = sketches.selectExpr(
        "doc_id AS id", "n_shingles", "explode(halves) AS half"
    )
    shared_half_keys = join_summary(
        half_keys, count_by_key(half_keys, ["half"], "n").filter("n > 1"), ["half"], "n"
    )
    half_keys_by_doc = shared_half_keys.groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_set("half")).alias("halves"),
        F.sum("n").alias("centrality"),
    )
    return (
        scratch_table(half_keys_by_doc.filter("size(halves) > 1"))
        .selectExpr("*", "posexplode(halves) AS (at, first)")
        .selectExpr("*", "explode(slice(halves, at + 2, size(halves))) AS second")
        .selectExpr("id", "n_shingles", "centrality", "xxhash64(first, second) AS key")
    )


def _bucket_leaders(keys: DataFrame) -> DataFrame:
    """Count the buckets for each (``id``, ``leader``) pair. A document may be its own leader."""
    # The hash fraction breaks ties consistently across buckets, so a cluster is not split over many leaders.
    leader_score = F.col("centrality") + F.pmod(F.xxhash64("id"), 2**20) / 2**20
    leaders = keys.groupBy("key").agg(
        F.max_by("id", leader_score).alias("leader"), F.count("*").alias("n")
    )
    keys_with_leader = join_summary(
        keys.drop("centrality"), leaders.filter("n > 1"), ["key"], "n"
    )
    return count_by_key(keys_with_leader, ["id", "n_shingles", "leader"], "n_buckets")


def _build_leader_pools(doc_leaders: DataFrame) -> DataFrame:
    """Assign each document to the comparison pool of its most frequent leader, with the leader as the probe."""
    top_leader = F.max_by("leader", F.struct("n_buckets", "leader"))
    return doc_leaders.groupBy("id", "n_shingles", F.expr("id = leader AS probe")).agg(
        top_leader.alias("pool")
    )


def _build_cross_component_pools(
    doc_leaders: DataFrame, components: DataFrame
) -> DataFrame:
    """Build one pool per component from its leaders whose buckets span components. Outside members are probes."""
    labeled = doc_leaders.join(never_broadcast(components), "id", "left")
    labeled = scratch_table(
        labeled.withColumn("component", F.coalesce("component", "id"))
    )
    leaders = labeled.groupBy("leader").agg(
        F.expr("max(CASE WHEN id = leader THEN component END) AS pool"),
        F.expr("min(component) != max(component) AS is_open"),
        F.count("*").alias("n"),
    )
    members = join_summary(labeled, leaders.filter("is_open"), ["leader"], "n")
    return members.selectExpr(
        "pool", "id", "n_shingles", "component != pool AS probe"
    ).distinct()
