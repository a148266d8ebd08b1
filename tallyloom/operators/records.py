"""Row-level transformations between raw text and typed columns. None of them triggers a shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_leading_date, valid_date_or_null
from tallyloom.functions.numbers import strict_int
from tallyloom.functions.text import pieces, words

OnInvalid = Literal["fail", "drop"]


def tokenize(
    df: DataFrame, text_col: str = "line", output_col: str = "word"
) -> DataFrame:
    """Replace a text column with one row per word; null and blank values produce no rows."""
    return df.withColumn(output_col, F.explode(words(text_col))).drop(text_col)


def split_fields(
    df: DataFrame, field_names: Sequence[str], text_col: str = "line"
) -> DataFrame:
    """Parse a line's non-empty tab-separated fields into the named columns.

    Missing fields are null and extra fields are ignored.
    """
    fields = pieces(text_col, "\t")
    return df.withColumns(
        {name: F.get(fields, index) for index, name in enumerate(field_names)}
    )


def normalize_dates(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the date parsed from the start of a text column, or null if invalid or outside years 1 to 9999."""
    parsed_df = df.withColumn(output_col, parse_leading_date(F.col(text_col)))
    return parsed_df.withColumn(output_col, valid_date_or_null(F.col(output_col)))


def with_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` columns extracted from a date column."""
    return df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def cast_measure(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add a text column's value strictly parsed as a 32-bit integer, or null if parsing fails."""
    return df.withColumn(output_col, strict_int(F.col(text_col)))


def filter_valid(
    df: DataFrame, is_valid: Column, error_reason: Column, on_invalid: OnInvalid
) -> DataFrame:
    """Drop invalid rows, or fail on the first one with an error that includes its ``line``."""
    if on_invalid == "drop":
        return df.filter(is_valid)
    if on_invalid != "fail":
        raise ValueError(f"on_invalid must be 'fail' or 'drop', not {on_invalid!r}")
    message = F.format_string("%s: '%s'", error_reason, F.coalesce("line", F.lit("")))
    return df.filter(F.when(is_valid, True).otherwise(F.raise_error(message)))


def format_keys(df: DataFrame, key_expr: Column, value_col: str) -> DataFrame:
    """Format a result as the ``key`` and ``value`` columns used for text output."""
    return df.select(
        key_expr.alias("key"), F.col(value_col).cast("bigint").alias("value")
    )


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    The optimizer pushes a filter below a projection by inlining each column's expression, which
    would parse every line several times. Filters on a generator's output are not pushed down.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))
