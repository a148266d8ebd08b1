"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Null and empty texts pass every filter and produce no
tokens, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.minhash import near_duplicates
from tallyloom.llm.pii import redact_pii
from tallyloom.llm.queries import (
    default_ranks,
    set_default_arrow_batch_size,
    read,
    toxicity_model,
)
from tallyloom.llm.selection import exclude_documents, deduplicate_documents
from tallyloom.llm.toxicity import toxicity_score
from tallyloom.workspace import scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a classifier trained on the labelled data in ``sf_dir``."""
    return docs.filter(toxicity_score(docs, toxicity_model(spark, sf_dir)) < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, then deduplicate on id and text."""
    set_default_arrow_batch_size(spark)
    return deduplicate_documents(
        exclude_documents(docs, near_duplicates(docs).filter("NOT kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, along with all rows that share their id (null-safe)."""
    return exclude_documents(
        docs,
        find_contamination(docs, read(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    set_default_arrow_batch_size(spark)
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and the SHA-256 hash of the decoded bytes."""
    set_default_arrow_batch_size(spark)
    return bpe.encode(docs, default_ranks(), with_decoded=True).selectExpr(
        "doc_id",
        "ids AS token_ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
