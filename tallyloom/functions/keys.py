"""Key formats for published ``key TAB value`` text output."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key() -> Column:
    """Build a ``year-month-day@location`` key without zero padding."""
    return F.concat(F.concat_ws("-", "year", "month", "day"), F.lit("@"), "location")


def pair_key() -> Column:
    """Build a ``person_a-person_b`` display key. Names may contain hyphens, so do not group by it."""
    return F.concat("person_a", F.lit("-"), "person_b")
