"""Predefined queries that run each operator with its production settings on a directory of Parquet tables."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.minhash import near_duplicates
from tallyloom.llm.pii import find_pii
from tallyloom.llm.pii_detectors import DETECTORS
from tallyloom.llm.quality import clean_documents
from tallyloom.llm.repeated_units import remove_repeated_units
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.site_style import extract_main_text
from tallyloom.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from tallyloom.llm.toxicity_model import ToxicityModel
from tallyloom.llm.url_filter import Rule, judge_urls
from tallyloom.sources.tables import table_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a limit. Does not affect results.

    Spark's default is 64 MiB, and each task holds several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4 << 20)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels``, defaulting the session to small Arrow batches."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(table_path(tables, name))


def default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    return train_toxicity(
        read(spark, tables, "documents"),
        read(spark, tables, "labels").filter(~is_held_out()),
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        packed = (token_ids.values.to_numpy().astype("<u4") for token_ids in ids)
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in packed], pa.string()
        )

    ranks = default_ranks()
    encoded = bpe.encode(read(spark, tables, "documents"), ranks)
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("ids").cast("bigint"), "ids_sha256": ids_sha256("ids")}
    )
    return (
        bpe.decode(with_stats, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark, in matched words and benchmark items."""
    contamination = find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text, excluding site boilerplate."""
    return extract_main_text(read(spark, tables, "pages"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicates(read(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen passages of 20+ words from each document. Repeats of 50+ words are always detected."""
    return remove_repeated_units(
        read(spark, tables, "documents"),
        unit="sentence",
        min_words=20,
        passage_words=50,
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most specific matching URL rule and the allow/block verdict for each page."""
    return judge_urls(read(spark, tables, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 24 shards, balanced by byte size and clustered by language, source and length."""
    assignments = assign_shards(
        read(spark, tables, "documents"), ["lang", "source", "n_chars"], n_shards=24
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        read(spark, tables, "documents"), toxicity_model(spark, tables)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it passes the filter."""
    return clean_documents(read(spark, tables, "documents")).drop("clean_text")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII, plus all PII spans as a string."""
    kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read(spark, tables, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
