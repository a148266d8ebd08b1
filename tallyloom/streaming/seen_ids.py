"""Deduplication of redelivered lines across batches, with no time limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.folder_table import FolderTable
from tallyloom.workspace import checkpoint_and_measure

IDS_PER_RANGE = 1 << 24
# Cap the number of partition folders so that sparse IDs do not each create their own.
_N_FOLDERS = 1024


def with_id_range(lines: DataFrame) -> DataFrame:
    """Add the ``id_range`` partition column, derived from ``line_id``."""
    return lines.withColumn(
        "id_range", F.expr(f"int(pmod(line_id DIV {IDS_PER_RANGE}, {_N_FOLDERS}))")
    )


class SeenIds:
    """Track the batch in which each ``line_id`` first appeared. Lookups read only the matching ID partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = FolderTable(
            spark,
            path,
            "line_id bigint, batch_id bigint, id_range int",
            "id_range",
            ["line_id"],
        )

    def claim(self, lines: DataFrame, batch_id: int) -> tuple[DataFrame, bool]:
        """Record new IDs and return the distinct lines not seen in an earlier batch.

        A replayed batch returns the same lines again. The second return value indicates a replay.
        """
        batch, seen = self.table.look_up(with_id_range(lines).distinct(), ["line_id"])
        deduplicated = batch.join(seen, "line_id", "left").filter(
            F.coalesce("batch_id", F.lit(batch_id)) == batch_id
        )
        claimed, n_recorded = checkpoint_and_measure(deduplicated, F.count("batch_id"))
        new_ids = claimed.filter("batch_id IS NULL").selectExpr(
            "line_id", f"{batch_id}L AS batch_id", "id_range"
        )
        self.table.append(new_ids)
        return claimed.select(*lines.columns), n_recorded > 0
