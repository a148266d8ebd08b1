"""Jobs that read and write friend lists and recommendations as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.friends.lists import parse_adjacency, repair_adjacency
from tallyloom.friends.recommendations import friend_recommendations
from tallyloom.functions.keys import pair_key
from tallyloom.operators.ordering import sort_by_key
from tallyloom.operators.records import format_keys
from tallyloom.sources.filesystem import validate_output_path
from tallyloom.sources.text_files import read_lines, write_key_values, write_lines
from tallyloom.workspace import checkpoint


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency lists from text files."""
    return parse_adjacency(read_lines(spark, path))


def publish_recommendations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_list_length: int | None = None,
) -> DataFrame:
    """Overwrite the output with sorted ``person_a-person_b TAB mutual_friends`` lines and return the pairs."""
    validate_output_path(spark, output_path, input_path)
    pairs = checkpoint(
        friend_recommendations(read_adjacency(spark, input_path), max_list_length)
    )
    write_key_values(
        sort_by_key(format_keys(pairs, pair_key(), "mutual_friends")),
        output_path,
        "overwrite",
    )
    return pairs


def publish_repaired_lists(adjacency: DataFrame, path: str) -> DataFrame:
    """Overwrite the text output with one symmetric list per person, then read it back and return it."""
    lines = repair_adjacency(adjacency).select(
        F.concat_ws(" ", "person", "friends").alias("line")
    )
    write_lines(lines, path, "overwrite")
    return read_adjacency(adjacency.sparkSession, path).withColumn(
        "degree", F.size("friends").cast("bigint")
    )
