"""Parsing of the city code dictionary from ``code SPACE name`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.records import OnInvalid, filter_valid
from tallyloom.sources.text_files import read_numbered_lines


def city_definitions(lines: DataFrame, on_invalid: OnInvalid = "fail") -> DataFrame:
    """Parse dictionary lines into ``line_no``, ``city_code`` and ``location``.

    Lines are right-trimmed and split on single spaces, so a multi-word name keeps only its first word,
    and two spaces after the code give an empty name. A line with only one field is invalid.
    """
    fields = F.split(F.rtrim("line"), " ", 3)
    valid = filter_valid(
        lines, F.size(fields) >= 2, F.lit("Invalid dictionary line"), on_invalid
    )
    return valid.select(
        "line_no",
        F.get(fields, 0).alias("city_code"),
        F.get(fields, 1).alias("location"),
    )


def city_dictionary(lines: DataFrame, on_invalid: OnInvalid = "fail") -> DataFrame:
    """Return one ``location`` per ``city_code``, keeping the last definition of a duplicated code."""
    definitions = city_definitions(lines, on_invalid)
    return definitions.groupBy("city_code").agg(
        F.max_by("location", "line_no").alias("location")
    )


def read_dictionary(
    spark: SparkSession, path: str, on_invalid: OnInvalid = "fail"
) -> DataFrame:
    """Read the city dictionary from a text file."""
    return city_dictionary(read_numbered_lines(spark, path), on_invalid)
