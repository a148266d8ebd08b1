"""Corpus-wide passage deduplication by hashing paragraphs, lines or sentences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import list_array, text_blocks
from tallyloom.llm.columns import array_sum, sanitize_text
from tallyloom.llm.text_units import FIELDS, UNIT_ENDS, anchored_units, delimited_units
from tallyloom.operators.joins import join_summary, join_lookup
from tallyloom.workspace import scratch_table

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Units are compared after NFKC normalisation and case folding, ignoring whitespace. Occurrences are ordered
    by ``rank`` (an integer, ``doc_id`` by default, nulls last) and then by offset in the text. Adjacent
    duplicates are removed only if they total at least ``min_words`` words, which preserves common phrases.
    The ``sentence`` unit splits lines further, to catch passages pasted into the middle of a line.

    A passage that starts and ends inside long sentences, or was re-wrapped, contains no complete unit. With
    ``passage_words``, n-grams of half that length are also units, selected so that at least one is removed from
    every repeated passage of that length. This can affect a first occurrence only if it overlaps its own repeat.

    Returns, per input row: ``doc_id``, the remaining ``text``, the ``removed`` spans as code point offsets into
    the original (end exclusive), ``n_removed_chars`` and ``has_repeats``. Null text is treated as empty, and long
    text is not truncated. Rank ties are broken by a hash of id and text; rows with the same rank, id and text are
    treated as one document and each is returned. Other columns are ignored, and empty input returns no rows.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"unit must be one of {sorted(UNIT_ENDS)}, not {unit!r}")
    if passage_words is not None and passage_words < max(min_words, 2):
        raise ValueError("passage_words must be at least 2 and at least min_words")
    sort_key = F.coalesce(
        (F.col("doc_id") if rank is None else rank).cast("bigint"), F.lit(2**63 - 1)
    )
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        sort_key.alias("rank"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    duplicate_spans = _repeated_spans(
        _extract_units(texts, unit, min_words, passage_words), min_words
    )
    with_spans = join_lookup(texts, duplicate_spans, ["rank", "tie"], "keep")
    removed = F.coalesce("removed", F.array().cast(_SPANS_TYPE))

    @F.arrow_udf("string")
    def remove_spans_udf(originals: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_spans(text.as_py(), spans.as_py())
                for text, spans in zip(originals, span_lists)
            ),
            pa.string(),
        )

    return with_spans.select(
        "doc_id",
        remove_spans_udf("text", removed).alias("text"),
        removed.alias("removed"),
        array_sum(removed, lambda span: span["end"] - span["start"]).alias(
            "n_removed_chars"
        ),
        (F.size(removed) > 0).alias("has_repeats"),
    )


def _extract_units(
    texts: DataFrame, unit: str, min_words: int, passage_words: int | None
) -> DataFrame:
    """Return one row per unit with at least one word, materialised without the text."""
    hashed = texts.select("rank", "tie", "text").mapInArrow(
        lambda batches: _hash_units(batches, unit, min_words, passage_words),
        "rank bigint, tie bigint, units array<struct<digest: bigint, start: bigint, size: bigint, n_words: bigint>>",
    )
    return scratch_table(hashed).selectExpr("rank", "tie", "inline(units)")


def _repeated_spans(units: DataFrame, min_words: int) -> DataFrame:
    """Merge previously seen units into ``removed`` spans per document, omitting documents with none."""
    occurrence = F.struct("rank", "tie", "start")
    groups = units.groupBy("digest").agg(
        F.min(occurrence).alias("earliest"), F.count("*").alias("n")
    )
    duplicates = join_summary(units, groups.filter("n > 1"), ["digest"], "n").filter(
        occurrence != F.col("earliest")
    )
    duplicates = duplicates.selectExpr(
        "rank", "tie", "start", "start + size AS end", "n_words"
    )

    # Overlapping units double-count words, but any run containing them already meets min_words.
    doc_window = Window.partitionBy("rank", "tie").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        duplicates.repartition("rank", "tie")
        .distinct()
        .withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(doc_window))
        .groupBy("rank", "tie", "run")
        .agg(span.alias("span"), F.sum("n_words").alias("n_words"))
        .filter(F.col("n_words") >= min_words)
        .groupBy("rank", "tie")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch],
    unit: str,
    min_words: int,
    passage_words: int | None,
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, 2 << 20):
        texts = block["text"].to_pylist()
        units_per_text = [delimited_units(text, unit) for text in texts]
        if passage_words is not None:
            anchored = anchored_units(
                texts, max(min_words, passage_words // 2), passage_words
            )
            units_per_text = [
                np.concatenate(pair) for pair in zip(units_per_text, anchored)
            ]
        units = pa.StructArray.from_arrays(np.concatenate(units_per_text).T, FIELDS)
        unit_lists = list_array(
            units, [len(text_units) for text_units in units_per_text]
        )
        yield from block.select(["rank", "tie"]).combine_chunks().append_column(
            "units", unit_lists
        ).to_batches()


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
