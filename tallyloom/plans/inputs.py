"""Readers for the parsed input tables. Queries over the archive drop invalid lines instead of failing."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.friends.lists import parse_adjacency
from tallyloom.sources.tables import read_table
from tallyloom.weather.cities import city_dictionary
from tallyloom.weather.peaks import city_peaks
from tallyloom.weather.readings import valid_readings


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the corpus lines."""
    return read_table(spark, tables, "text_lines")


def reading_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw temperature reading lines."""
    return read_table(spark, tables, "reading_lines")


def cities(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lookup table that maps city codes to names."""
    return city_dictionary(read_table(spark, tables, "city_lines"), "drop")


def readings(spark: SparkSession, tables: str) -> DataFrame:
    """Load the valid temperature readings."""
    return valid_readings(reading_lines(spark, tables), cities(spark, tables), "drop")


def peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the peak temperature per city and day."""
    return city_peaks(readings(spark, tables))


def adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Load the initial snapshot of the friend lists, before any updates."""
    return parse_adjacency(read_table(spark, tables, "friend_lines").select("line"))


def updates(spark: SparkSession, tables: str) -> DataFrame:
    """Load the friend list updates, each a full new version of a list."""
    return parse_adjacency(read_table(spark, tables, "friend_updates"))
