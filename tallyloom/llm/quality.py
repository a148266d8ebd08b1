"""Line-level quality filtering: remove low-quality lines, then filter documents by how much text was removed.

Everything is computed per row with built-in functions, so there is no shuffle and no Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import array_sum, let, sanitize_text

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]?"""
# Separators used in navigation menus and breadcrumbs.
_MENU_SEPARATORS = ("|", " » ", " › ", " > ", " • ", " · ")
# Common phrases in legal notices and site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # Lines with at most this many words are treated as headings or notices rather than paragraphs.
    short_line_words: int = 30
    # Maximum menu separators, symbols or doubled marks ("!!", "??") per 100 words in a line.
    max_marks_percent: int = 25
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that violate a rule, and flag documents that lose too much text or fail the base checks.

    Returns, per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the original text; ``base_failed`` (too short or repetitive); ``kept``; the number of
    lines removed for ``navigation``, ``boilerplate`` and ``punctuation`` as ``n_<rule>_lines``; ``n_lost_chars``;
    and ``clean_text``.

    Null or empty text has no words and is rejected; long text is not truncated. Values equal to a threshold pass.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    evaluated_lines = F.transform(
        F.split(text, "\n"), lambda line: _evaluate_line(line, rules)
    )
    # Unlike a projection, a generator is evaluated once even if downstream filters and columns all reference it.
    df = docs.select("doc_id", F.explode(F.array(sanitize_text())).alias("text"))
    df = df.select("doc_id", F.explode(F.array(evaluated_lines)).alias("lines"))
    lines = F.col("lines")
    non_blank_lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    words = F.flatten(lines["words"])
    metrics = F.struct(
        array_sum(lines, lambda line: F.size(line["words"])).alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        array_sum(lines, lambda line: line["n_symbols"]).alias("n_symbols"),
        let(non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("bigint")
        .alias("n_dup_lines"),
        let(words, lambda arr: _count_repeated_words(arr, rules.repeat_window)).alias(
            "n_repeat_words"
        ),
        *(
            _count_violations(lines, violation)
            for violation in ("navigation", "boilerplate", "punctuation")
        ),
        array_sum(lines, lambda line: line["n_chars"]).alias("n_chars"),
        array_sum(
            lines, lambda line: F.nvl2(line["fault"], line["n_chars"], F.lit(0))
        ).alias("n_lost_chars"),
        F.array_join(
            F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
        ).alias("clean_text"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("n_lost_chars") <= rules.max_lost_percent * F.col(
        "n_chars"
    )
    return df.select("doc_id", F.inline(F.array(metrics))).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "n_lost_chars",
            "clean_text",
        ),
    )


def _evaluate_line(text: Column, rules: QualityRules) -> Column:
    """Return a line's ``text``, ``words``, ``n_chars``, ``n_symbols`` and ``fault`` (first violation, or null)."""
    line_stats = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.length(text).alias("n_chars"),
        _count_occurrences(text, _SYMBOLS).alias("n_symbols"),
    )
    return let(
        line_stats, lambda line: line.withField("fault", _first_violation(line, rules))
    )


def _first_violation(line: Column, rules: QualityRules) -> Column:
    text = line["text"]
    n_words = F.size(line["words"]).cast("bigint")
    is_short = n_words <= rules.short_line_words

    def exceeds_mark_limit(n_marks: Column) -> Column:
        return 100 * n_marks > F.greatest(rules.max_marks_percent * n_words, F.lit(100))

    phrases = F.array(*map(F.lit, rules.boilerplate)).cast("array<string>")
    has_boilerplate = let(
        F.lower(text),
        lambda lower: F.exists(phrases, lambda phrase: F.contains(lower, phrase)),
    )
    # A paragraph may end mid-sentence, as long as it contains a sentence terminator.
    is_punctuated = F.when(
        is_short, F.element_at(line["words"], -1).rlike(f"{_SENTENCE_END}$")
    ).otherwise(text.rlike(_SENTENCE_END))
    return (
        F.when(n_words == 0, F.lit(None))
        .when(
            exceeds_mark_limit(_count_occurrences(text, _MENU_SEPARATORS)), "navigation"
        )
        .when(is_short & has_boilerplate, "boilerplate")
        .when(
            ~is_punctuated
            | exceeds_mark_limit(
                line["n_symbols"] + _count_occurrences(text, ["!!", "??"])
            ),
            "punctuation",
        )
    )


def _count_occurrences(text: Column, substrings) -> Column:
    return sum(
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sub))))
        / len(sub.encode())
        for sub in substrings
    ).cast("bigint")


def _count_violations(lines: Column, violation: str) -> Column:
    return array_sum(
        lines, lambda line: line["fault"].eqNullSafe(violation).cast("int")
    ).alias(f"n_{violation}_lines")


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no repeats, so unique hashes serve as a fast path. Otherwise the n-grams themselves are sorted
    to find the duplicates.
    """
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, n))
        ),
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, n)).alias("text"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, index: F.least(start - F.get(offsets, index - 1), F.lit(n)),
        )
        return array_sum(increments, lambda x: x)

    return (
        F.when(F.size(words) <= n, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - n + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
