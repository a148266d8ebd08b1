"""Column expressions shared across operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(items: Column, weight: Callable[[Column], Column]) -> Column:
    """Sum ``weight(item)`` over an array as a 64-bit integer."""
    return F.aggregate(
        items, F.lit(0).cast("bigint"), lambda total, item: total + weight(item)
    )
