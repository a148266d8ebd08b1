"""Filter and deduplicate documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.broadcasts import (
    fits_broadcast,
    never_broadcast,
    size_in_bytes,
)
from tallyloom.workspace import scratch_table_and_measure


def select_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``selected_ids``, using a null-safe semi join."""
    return _filter_by_ids(docs, _distinct_ids_with_join_hint(selected_ids), "left_semi")


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is not in ``excluded_ids``, using a null-safe anti join."""
    return _filter_by_ids(docs, _distinct_ids_with_join_hint(excluded_ids), "left_anti")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows on ``doc_id`` and ``text``. Text is compared only for ids that occur more than once."""
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    ids = _distinct_ids_with_join_hint(duplicate_ids)
    deduplicated = _filter_by_ids(docs, ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return _filter_by_ids(docs, ids, "left_anti").union(deduplicated)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


def _distinct_ids_with_join_hint(df: DataFrame) -> DataFrame:
    """Return distinct ids, hinted for broadcast if they fit (to avoid shuffling text), else for a merge join."""
    ids, n_bytes = scratch_table_and_measure(
        df.select("doc_id").distinct(), size_in_bytes(["doc_id"])
    )
    return (
        F.broadcast(ids)
        if fits_broadcast(df.sparkSession, n_bytes)
        else never_broadcast(ids)
    )
