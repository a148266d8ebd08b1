"""Individual steps of the word count, monthly and recommendation jobs, each run on the full tables.

They expose each job's intermediate results, which helps when debugging unexpected output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.corpus.counts import word_count
from tallyloom.friends import lists, recommendations
from tallyloom.functions.keys import day_key, pair_key
from tallyloom.operators import aggregates, joins, ordering, pairs, records
from tallyloom.plans import inputs
from tallyloom.sources import replay, results, text_files
from tallyloom.sources.tables import read_table
from tallyloom.weather import cities, peaks, readings
from tallyloom.workspace import scratch_path


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the corpus from text files as a job would. Null lines become empty strings."""
    return text_files.read_lines(
        spark, replay.as_text_files(inputs.text_lines(spark, tables))
    )


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each line into one row per word."""
    return records.tokenize(inputs.text_lines(spark, tables).select("line_id", "line"))


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count each word by summing 1 per occurrence."""
    return aggregates.sum_by_key(tokenize(spark, tables), ["word"], F.lit(1))


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word counts as key-value pairs, sorted by key as in the published output."""
    counts = word_count(inputs.text_lines(spark, tables))
    return ordering.sort_by_key(records.format_keys(counts, F.col("word"), "count"))


def write_key_values(spark: SparkSession, tables: str) -> DataFrame:
    """Write the word counts as key-value text and return the output lines."""
    path = scratch_path(spark, "key-values")
    text_files.write_key_values(sort_by_key(spark, tables), path)
    return text_files.read_lines(spark, path)


def read_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Read the city lookup table from text files as a job would."""
    path = replay.as_text_files(
        read_table(spark, tables, "city_lines").orderBy("line_no")
    )
    return cities.read_dictionary(spark, path, "drop")


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Split each reading line into its three string fields."""
    fields = records.split_fields(inputs.reading_lines(spark, tables), readings.FIELDS)
    return fields.select("line_id", *readings.FIELDS)


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading's raw ``observed_at`` field and its parsed date."""
    fields = split_fields(spark, tables).select("line_id", "observed_at")
    return records.normalize_dates(fields, "observed_at", "observed_on")


def with_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading's date with year, month and day columns."""
    return records.with_date_parts(
        normalize_dates(spark, tables).drop("observed_at"), "observed_on"
    )


def cast_measure(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading's raw ``temperature_text`` field and its parsed temperature."""
    fields = split_fields(spark, tables).select("line_id", "temperature_text")
    return records.cast_measure(fields, "temperature_text", "temperature")


def filter_valid_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings that have a date, a city code (known or not) and a temperature."""
    parsed_df = readings.parse_readings(inputs.reading_lines(spark, tables))
    valid_df = readings.filter_valid_readings(parsed_df, "drop")
    return valid_df.select("line_id", "observed_on", "city_code", "temperature")


def lookup_join(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the well-formed readings to the city lookup table. Unknown codes get a null name."""
    readings_df = filter_valid_readings(spark, tables)
    return joins.join_lookup(
        readings_df, inputs.cities(spark, tables), ["city_code"], "keep"
    )


def daily_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's hottest reading across all cities."""
    return peaks.daily_peak(inputs.readings(spark, tables))


def first_n_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily peaks for each month's two earliest days, with their rank."""
    return peaks.monthly_first_days(inputs.readings(spark, tables))


def top_n_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the two highest daily peaks per month, with their rank."""
    return peaks.monthly_hottest_days(inputs.readings(spark, tables))


def write_result(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily peaks as a table and read them back."""
    return results.write_result(
        daily_peak(spark, tables), scratch_path(spark, "result")
    )


def parse_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each adjacency line into a person and their friends."""
    return lists.parse_adjacency(
        read_table(spark, tables, "friend_lines").select("line_id", "line")
    )


def canonical_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing with its line, spelled with the greater name first."""
    edges = lists.explode_friends(parse_adjacency(spark, tables))
    return pairs.canonical_pairs(edges, "person", "friend", lists.PAIR_COLUMNS)


def direct_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one pair per person and listed friend."""
    return recommendations.direct_pairs(inputs.adjacency(spark, tables))


def candidate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Generate all pairs of friends within each adjacency list."""
    return recommendations.candidate_pairs(inputs.adjacency(spark, tables))


def tagged_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Union the direct and candidate pairs, tagged by type."""
    return recommendations.tagged_pairs(
        direct_pairs(spark, tables), candidate_pairs(spark, tables)
    )


def sum_unless_direct(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recommendations with a single aggregation over the tagged pairs."""
    return recommendations.sum_indirect_pairs(tagged_pairs(spark, tables))


def exclude_direct_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recommendations by counting candidate pairs and then excluding direct pairs."""
    counts = aggregates.count_by_key(
        candidate_pairs(spark, tables), lists.PAIR_COLUMNS, "mutual_friends"
    )
    return recommendations.exclude_direct_pairs(counts, direct_pairs(spark, tables))


def format_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Format the hottest days and the recommendations as output key-value pairs."""
    days = records.format_keys(top_n_per_group(spark, tables), day_key(), "temperature")
    friends = records.format_keys(
        sum_unless_direct(spark, tables), pair_key(), "mutual_friends"
    )
    return days.withColumn("layout", F.lit("day")).union(
        friends.withColumn("layout", F.lit("pair"))
    )
