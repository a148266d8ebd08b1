"""Text tokenisation and normalisation."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only space, tab, LF, CR and form feed are delimiters; other whitespace is part of the word.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def words(text: Column | str) -> Column:
    """Split text into words, in order and without normalisation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def pieces(text: Column | str, separator: str) -> Column:
    """Split text on a literal separator and drop empty strings, so consecutive separators act as one."""
    return F.array_remove(F.split(text, re.escape(separator)), "")


def normalize_term(word: Column | str) -> Column:
    """Lowercase a word and strip leading and trailing ASCII punctuation."""
    stripped = F.btrim(word, F.lit(string.punctuation))
    # With the default collation, lowercasing would depend on each machine's locale.
    return F.lower(F.collate(stripped, "UNICODE")).cast("string")
