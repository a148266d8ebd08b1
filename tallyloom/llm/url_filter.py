"""URL allowlist and blocklist matching with a trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import ascii_lower, url_host, url_path, sanitize_text
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_lookup, skew_join
from tallyloom.workspace import scratch_table, scratch_table_and_measure

# Cap the rule text size, because the broadcast trie takes about 20 times as much memory.
MAX_RULE_BYTES = 16 << 20

_VERDICTS = ("allow", "block")
# Trie edges are strings. These sentinel keys link a host to its paths, and a path to its rules.
_PATHS, _RULES = 0, 1


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on a ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = ""


def parse_rules(lines: Iterable[str]) -> Iterator[Rule]:
    """Rules from lines such as ``block example.org/es/``. Blank lines and ``#`` comments are skipped."""
    for line in lines:
        if fields := line.partition("#")[0].split():
            verdict, target = fields
            host, slash, path = target.partition("/")
            yield Rule(verdict, host, slash + path)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` (or null) and ``verdict``.

    Matches are ranked by number of host labels, then by path length, and block takes precedence on ties. A URL
    that is null or has no ``://`` gets an empty host and path and the default verdict. Rows are classified
    independently without a shuffle, so duplicates are preserved. Existing columns with the four output names
    are overwritten.
    """
    _validate_verdict(default)
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules, max_rule_bytes))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            _longest_match(trie.value, host, path) or (None, default)
            for host, path in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    matched = _with_host_and_path(pages).withColumn(
        "rule", longest_match("host", "path")
    )
    return matched.withColumns(
        {"rule": F.col("rule")["rule"], "verdict": F.col("rule")["verdict"]}
    )


def classify_urls_by_table(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Classify URLs like ``judge_urls``, using a rules table of any size with ``verdict``, ``host`` and ``path``.

    Rules totalling at most ``max_rule_bytes`` are broadcast as a trie. Larger tables are matched with joins,
    which gives the same result. A null host or path in a rule is treated as empty.
    """
    _validate_verdict(default)
    staged_rules, n_bytes, n_invalid = scratch_table_and_measure(
        rules.select(
            "verdict",
            ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        ),
        F.sum(F.octet_length(F.concat_ws(" ", *Rule._fields))),
        F.count_if(~sanitize_text("verdict").isin(*_VERDICTS)),
    )
    if n_invalid:
        raise ValueError(
            f"A verdict must be allow or block, and that of {n_invalid} rules is not"
        )
    if (n_bytes or 0) <= max_rule_bytes:
        return judge_urls(
            pages, map(Rule._make, staged_rules.collect()), default, max_rule_bytes
        )

    # Nest the input columns in a struct to avoid name collisions in the joins.
    keyed_pages = _with_host_and_path(pages).select(
        "host", "path", F.struct("*").alias("page")
    )
    best_matches = _longest_match_by_joins(
        scratch_table(keyed_pages.select("host", "path").distinct()), staged_rules
    )
    page = (
        F.col("page")
        .withField("rule", F.col("rule"))
        .withField("verdict", F.coalesce("verdict", F.lit(default)))
    )
    return (
        join_lookup(keyed_pages, best_matches, ["host", "path"], "keep")
        .select(page.alias("page"))
        .select("page.*")
    )


def _longest_match_by_joins(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` with a match.

    Each URL is expanded to its host and parent domains, then to one path prefix per distinct rule length on each
    domain. The work per URL therefore does not grow with the rule count, even if rules are skewed to one site.
    """
    # Deduplicate rules. "block" sorts after "allow", so it takes precedence on conflicts.
    unique_rules = (
        rules.toDF("verdict", "site", "prefix")
        .groupBy("site", "prefix")
        .agg(F.max("verdict").alias("verdict"))
    )
    sites, max_labels = scratch_table_and_measure(
        unique_rules.groupBy("site").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        ),
        F.max(F.size(F.split("site", r"\."))),
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    host_suffixes = urls.withColumn("depth", F.explode(depths)).selectExpr(
        "*", "substring_index(host, '.', -depth) AS site"
    )
    candidates = scratch_table(
        skew_join(host_suffixes, never_broadcast(sites), ["site"])
        .selectExpr("*", "explode(filter(lengths, n -> n <= length(path))) AS length")
        .selectExpr(
            "host", "path", "depth", "length", "site", "left(path, length) AS prefix"
        )
    )
    longest = F.max(
        F.struct("depth", "length", F.concat("site", "prefix").alias("rule"), "verdict")
    )
    matches_by_url = skew_join(
        candidates, never_broadcast(unique_rules), ["site", "prefix"]
    ).groupBy("host", "path")
    return matches_by_url.agg(longest.alias("longest")).select(
        "host", "path", "longest.rule", "longest.verdict"
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {"host": url_host(sanitize_text("url")), "path": url_path(sanitize_text("url"))}
    )


def _validate_verdict(verdict: str) -> None:
    if verdict not in _VERDICTS:
        raise ValueError(f"A verdict must be allow or block, not {verdict!r}")


def _build_trie(rules: Iterable[Rule], max_bytes: int) -> dict:
    root, n_bytes = {}, 0
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        n_bytes += len(f"{verdict} {host}{path}\n".encode())
        if n_bytes > max_bytes:
            raise ValueError(
                f"The rules take more than max_rule_bytes ({max_bytes}); use judge_urls_by_table"
            )
        host, node = host.encode().lower().decode(), root
        segments, tail = _split_path(path)
        for edge in [*reversed(host.split(".")), _PATHS, *segments, _RULES]:
            node = node.setdefault(edge, {})
        # A rule may end mid-segment. Index these partial segments by length so a lookup is one probe per length.
        rules_by_prefix = node.setdefault(len(tail), {})
        if verdict == "block" or tail not in rules_by_prefix:
            rules_by_prefix[tail] = (host + path, verdict)
    return root


def _longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    segments, tail = _split_path(path)
    for host_node in reversed(_walk_trie(trie, reversed(host.split(".")))):
        path_nodes = _walk_trie(host_node.get(_PATHS, {}), segments)
        for path_node, next_segment in reversed(
            list(zip(path_nodes, [*segments, tail]))
        ):
            for length, rules_by_prefix in sorted(
                path_node.get(_RULES, {}).items(), reverse=True
            ):
                if rule := rules_by_prefix.get(next_segment[:length]):
                    return rule
    return None


def _walk_trie(node: dict, edges: Iterable[str]) -> list[dict]:
    """Return ``node`` and its descendants along ``edges``, stopping at the first missing edge."""
    nodes = [node]
    for edge in edges:
        if edge not in nodes[-1]:
            break
        nodes.append(nodes[-1][edge])
    return nodes


def _split_path(path: str) -> tuple[list[str], str]:
    """Split a path into its slash-terminated segments and the trailing remainder."""
    *segments, tail = path.split("/")
    return segments, tail
