"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by keying each node on its host and its path from the root.
This makes the merge an aggregation, so no task holds a whole site. Template content has low entropy in both
presentation (a node's children) and content (its text blocks). Subtrees with low importance are pruned from
each page.

Entropy cannot distinguish rotating ads or reader comments from an article, and gives no signal for single-page
hosts. Link text and text that the markup identifies as boilerplate therefore add no importance.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.batches import text_blocks
from tallyloom.llm.columns import url_host, sanitize_text
from tallyloom.llm.html_blocks import ARTICLE, block_priors, parse_html
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_summary, join_lookup
from tallyloom.workspace import scratch_table

# ``layout`` hashes a page's tree structure without its text. ``article`` hashes the candidate article text.
# A node is an ``anchor`` if it contains a title, or text that the markup declares to be the article.
_PARSED_PAGE_SCHEMA = """
    page_id bigint, url string, layout bigint, article bigint,
    nodes array<struct<id: bigint, parent: int, style: bigint, anchor: boolean>>,
    blocks array<struct<node: int, text: string, worth: float>>
"""
# Attenuation factor from the paper: the weight of text and descendants in a single-style node's importance.
_ATTENUATION = 0.9
_IMPORTANCE_SMOOTHING = 4


def extract_main_text(pages: DataFrame, min_importance: float = 0.4) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Each input row yields one output row, including duplicates and null ids. Null HTML yields empty
    text, long or malformed HTML is parsed in full, and URLs without a host are grouped as one site. Other
    columns are ignored, and empty input yields an empty result.
    """
    parsed = parse_pages(pages)
    hashed_blocks_expr = "transform(blocks, b -> struct(b.node, xxhash64(b.text) AS digest, length(b.text) AS size, b.worth))"
    outlines = scratch_table(
        parsed.select(
            "layout", "article", "nodes", F.expr(hashed_blocks_expr).alias("blocks")
        )
    )
    node_masks = _flag_retained_nodes(
        outlines, site_style_tree(outlines), min_importance
    )

    # Reparsing is cheaper than materialising every page's text.
    retained_text_expr = (
        "filter(blocks, b -> kept[b.node] AND b.worth IS NOT NULL).text"
    )
    flagged_pages = join_lookup(parsed, node_masks, ["layout"])
    texts = flagged_pages.select(
        "page_id", "url", F.array_join(F.expr(retained_text_expr), "\n\n").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into nodes and blocks. A block's ``worth`` is its non-link fraction, or null for boilerplate."""
    url = F.make_valid_utf8(F.col("url").cast("string"))
    sources = pages.select(
        F.col("page_id").cast("bigint"),
        url.alias("url"),
        url_host(url).alias("host"),
        sanitize_text("html").alias("text"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_PAGE_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, 2 << 20):
            yield pa.RecordBatch.from_pylist(
                [_parse_page(**page) for page in batch.to_pylist()], schema
            )

    return sources.mapInArrow(parse, _PARSED_PAGE_SCHEMA)


def site_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``n_pages``, ``n_styles``, ``presentation`` importance and text statistics per node ``id``.

    Importance is the style entropy in base ``n_pages``: 0 if all pages share a style, 1 if they all differ.
    ``size`` is the text length per page, ``worth`` its non-link fraction, and ``log_repeats`` the mean block
    entropy across pages. Pages are deduplicated by article so that mirrors are not mistaken for a template.
    """
    nodes = outlines.selectExpr("article", "inline(nodes)")
    article_counts = count_by_key(nodes, ["id", "style", "article"], "n_rows")
    style_counts = article_counts.groupBy("id", "style").agg(
        F.count("*").alias("n"), F.sum("n_rows").alias("n_rows")
    )
    presentation_stats = style_counts.groupBy("id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_pages"),
        F.count("*").alias("n_styles"),
        F.expr(
            "1 - coalesce(try_divide(sum(n * ln(n)), sum(n) * ln(sum(n))), 0) AS presentation"
        ),
    )

    blocks = outlines.selectExpr("article", "nodes.id AS ids", "inline(blocks)").where(
        "worth IS NOT NULL"
    )
    distinct_blocks = blocks.selectExpr(
        "ids[node] AS id", "digest", "size", "worth", "article"
    ).distinct()
    content_stats = (
        count_by_key(distinct_blocks, ["id", "digest", "size", "worth"], "n")
        .groupBy("id")
        .agg(
            F.expr("sum(n * size) AS size"),
            F.expr("sum(n * size * worth) / sum(n * size) AS worth"),
            F.expr("sum(n * size * ln(n)) / sum(n * size) AS log_repeats"),
        )
    )
    tree = presentation_stats.join(never_broadcast(content_stats), "id", "left").fillna(
        0
    )
    return tree.withColumn("size", F.expr("size / n_pages"))


def _flag_retained_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return a boolean mask ``kept`` per distinct ``layout``, marking the nodes whose text is retained."""
    nodes = outlines.selectExpr("layout", "posexplode(nodes) AS (at, node)")
    layout_nodes = nodes.select(
        "layout", "at", "node.id", "node.parent", "node.anchor"
    ).distinct()
    node_stats = F.struct(
        "at",
        "parent",
        "anchor",
        "n_pages",
        "n_styles",
        "presentation",
        "size",
        "worth",
        "log_repeats",
    )
    by_layout = join_summary(layout_nodes, tree, ["id"], "n_rows").groupBy("layout")

    @F.arrow_udf("array<boolean>")
    def prune(trees: pa.Array) -> pa.Array:
        return pa.array(
            [_prune(layout_tree.as_py(), min_importance) for layout_tree in trees],
            pa.list_(pa.bool_()),
        )

    layout_trees = by_layout.agg(F.sort_array(F.collect_list(node_stats)).alias("tree"))
    return layout_trees.select("layout", prune("tree").alias("kept"))


def _prune(nodes: list[dict], min_importance: float) -> list[bool]:
    """Prune low-importance subtrees top-down and return a mask of the nodes whose text is retained.

    The threshold is relative to the main node (the one with the most non-template text), so a site of
    near-duplicates keeps its articles. Paths to the main node and to important anchors are never pruned. If such
    anchors exist, the article is the smallest subtree containing them and the main node, and non-template text
    outside it is treated as comments.
    """
    nodes = [
        node | {"content": _content_importance(node, n_site_pages=nodes[0]["n_pages"])}
        for node in nodes
    ]
    main_index = max(
        range(len(nodes)),
        key=lambda index: nodes[index]["size"] * nodes[index]["content"],
    )
    threshold = min_importance * nodes[main_index]["content"]
    is_content = [
        node["content"] > 0 and node["content"] >= threshold for node in nodes
    ]
    anchors = {
        index
        for index, node in enumerate(nodes)
        if node["anchor"] and is_content[index]
    }
    n_protected = [
        int(index == main_index or index in anchors) for index in range(len(nodes))
    ]
    for index in range(len(nodes) - 1, 0, -1):
        n_protected[nodes[index]["parent"]] += n_protected[index]
    article_root = (
        max(index for index, n in enumerate(n_protected) if n == n_protected[0])
        if anchors
        else 0
    )

    retained = []
    for index, (node, importance) in enumerate(
        zip(nodes, _composite_importance(nodes))
    ):
        retained.append(
            index == article_root
            or (
                index > 0
                and retained[node["parent"]]
                and (n_protected[index] or importance >= threshold)
            )
        )
    return [
        bool(is_retained and has_content)
        for is_retained, has_content in zip(retained, is_content)
    ]


def _content_importance(node: dict, n_site_pages: int) -> float:
    """Return one minus the entropy of a node's blocks across its pages, scaled by ``worth``.

    A node with identical text on just two pages of a large site is weak evidence of a template, so the entropy
    of rare nodes is normalised by a smoothed, larger page count.
    """
    n_pages = max(2, min(n_site_pages, _IMPORTANCE_SMOOTHING * node["n_pages"]))
    return node["worth"] * round(1 - node["log_repeats"] / math.log(n_pages), 9)


def _composite_importance(nodes: list[dict]) -> list[float]:
    """Combine each node's presentation with the length-weighted importance of its text and children, bottom-up."""
    sizes = [node["size"] for node in nodes]
    weighted_sums = [node["size"] * node["content"] for node in nodes]
    composite = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        if sizes[index]:
            content_weight = _ATTENUATION ** node["n_styles"]
            composite[index] = (1 - content_weight) * node[
                "presentation"
            ] + content_weight * weighted_sums[index] / sizes[index]
        if index:
            sizes[node["parent"]] += sizes[index]
            weighted_sums[node["parent"]] += sizes[index] * composite[index]
    return composite


def _parse_page(page_id: int | None, url: str | None, host: str, text: str) -> dict:
    nodes, blocks = parse_html(text)
    priors = block_priors(nodes, blocks)
    candidates = [block for block, is_candidate in zip(blocks, priors) if is_candidate]
    anchors = {
        block.node
        for block in candidates
        if block.is_title or nodes[block.node].section == ARTICLE
    }
    node_ids = []
    for node in nodes:
        node_ids.append(
            _digest(f"{node_ids[node.parent]} {node.name}" if node_ids else host)
        )
    return {
        "page_id": page_id,
        "url": url,
        "layout": _digest(f"{node_ids} {sorted(anchors)}"),
        "article": _digest("\n".join(block.text for block in candidates)),
        "nodes": [
            (
                node_ids[index],
                node.parent,
                _digest(" ".join(node.children)),
                index in anchors,
            )
            for index, node in enumerate(nodes)
        ],
        "blocks": [
            (block.node, block.text, 1 - block.link_share if is_candidate else None)
            for block, is_candidate in zip(blocks, priors)
        ],
    }


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
