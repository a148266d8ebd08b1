"""Strict number parsing and small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null for anything else.

    A plain cast would also accept surrounding whitespace.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
