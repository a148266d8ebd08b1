"""Parse HTML, including malformed markup, into a tree of layout nodes and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

ELSEWHERE, MAIN, ARTICLE = range(3)

# Elements grouped by their semantics in the HTML standard.
_RAW_TEXT = "script|style|title|textarea|noscript|noframes|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist dialog object select svg template video".split()
)
_LAYOUT_TAGS = set(
    "article aside center div fieldset footer form header main menu nav section table td".split()
)
_PROSE_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p "
    "pre summary tbody tfoot th thead tr ul".split()
)
# Maps a start tag to (elements it implicitly closes, elements that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)

# No alternative can fail once its prefix matches, so parsing takes linear time even with unclosed markup.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT})(?![^\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long character references to stay within Python's int digit limit. Code points need at most seven digits.
_PADDED_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """A layout element. Plain paragraphs and lists belong to their enclosing node.

    ``marked`` is true if the markup flags the node as boilerplate. ``section`` records whether it is inside
    a declared ``ARTICLE``, inside the declared ``MAIN`` section, or ``ELSEWHERE``.
    """

    parent: int
    tag: str
    name: str
    marked: bool = False
    section: int = ELSEWHERE
    children: Counter = field(default_factory=Counter)


@dataclass
class Block:
    """A run of text between block boundaries, with its link density (the fraction of text inside links)."""

    node: int
    text: str
    link_share: float
    is_title: bool


def parse_html(html: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes, parents first, and its visible text blocks in document order."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.text(html[position:])
    parser.end_block()
    return parser.nodes, parser.blocks


class _PageParser:
    def __init__(self):
        self.nodes, self.blocks = [Node(-1, "", "")], []
        # One entry per open element: (tag, index of the node that owns its text, whether the text is visible).
        self.stack = [("", 0, True)]
        self.depths: dict[str, list[int]] = {}
        self.pieces, self.n_linked = [], 0

    def text(self, raw: str) -> None:
        if self.stack[-1][2]:
            self.pieces.append(
                unescape(_PADDED_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.n_linked += len(self.pieces[-1].strip()) if self.depths.get("a") else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._unwind(close_depth)
        if tag == "br":
            self.text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in _HIDDEN_TAGS and raw_attrs.endswith("/"))
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        label = " ".join(
            attrs[name] for name in ("id", "class", "role") if name in attrs
        )
        words = [word.lower() for word in _NAME_WORD.findall(label)]
        _, node, visible = self.stack[-1]
        # Treat tables inside a declared article as data rather than layout.
        is_layout = tag in _LAYOUT_TAGS and not (
            tag in ("table", "td") and self.nodes[node].section == ARTICLE
        )
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or _INVISIBLE_STYLE.search(attrs.get("style", ""))
        ):
            visible = False
        elif is_layout or (is_block and words):
            node = self._add_node(node, tag, words)
        elif not _BOILERPLATE_WORDS.isdisjoint(words):
            visible = False
        if tag != "a" or "href" in attrs:
            self.depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append((tag, node, visible))

    def close(self, tag: str) -> None:
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            self.end_block()
        if depth := self._depth(tag):
            self._unwind(depth)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_share = min(1.0, self.n_linked / len(text))
            self.blocks.append(
                Block(self.stack[-1][1], text, link_share, bool(self._depth("h1")))
            )
        self.pieces, self.n_linked = [], 0

    def _add_node(self, parent: int, tag: str, words: list[str]) -> int:
        parent_node = self.nodes[parent]
        selector = ".".join([tag, *words])
        parent_node.children[selector] += 1
        declared_section = (
            ARTICLE
            if tag == "article"
            else MAIN if tag == "main" or words == ["main"] else ELSEWHERE
        )
        section = max(parent_node.section, declared_section)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or (section == ELSEWHERE and (tag == "header" or words == ["header"]))
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.nodes.append(
            Node(
                parent,
                tag,
                f"{selector}#{parent_node.children[selector]}",
                is_boilerplate,
                section,
            )
        )
        return len(self.nodes) - 1

    def _depth(self, tag: str) -> int:
        return depths[-1] if (depths := self.depths.get(tag)) else 0

    def _unwind(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag = self.stack[-1][0]
            if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
                self.end_block()
            self.depths[self.stack.pop()[0]].pop()


def block_priors(nodes: list[Node], blocks: list[Block]) -> list[bool]:
    """Return whether each block could be article content, based on the page's markup alone.

    Boilerplate nodes are excluded. If the page declares an article or main section, only its blocks qualify,
    plus any title outside it when it has none of its own.
    """
    is_content = _flag_content_nodes(nodes, blocks)
    section = max(
        (nodes[block.node].section for block in blocks if is_content[block.node]),
        default=ELSEWHERE,
    )
    in_section = [
        is_content[block.node] and nodes[block.node].section == section
        for block in blocks
    ]
    has_title = any(
        block.is_title for block, is_inside in zip(blocks, in_section) if is_inside
    )
    return [
        is_inside or (block.is_title and is_content[block.node] and not has_title)
        for block, is_inside in zip(blocks, in_section)
    ]


def _flag_content_nodes(nodes: list[Node], blocks: list[Block]) -> list[bool]:
    """Return whether each node is outside all boilerplate subtrees.

    The boilerplate flag is ignored on article wrappers, such as ``<div class="has-sidebar">`` or a form around
    the whole page. A wrapper contains the declared main section, or a title and most of the text.
    """
    text_lengths = [0] * len(nodes)
    has_title = [False] * len(nodes)
    has_main = [node.tag == "main" for node in nodes]
    for block in blocks:
        text_lengths[block.node] += len(block.text)
        has_title[block.node] |= block.is_title
        has_main[block.node] |= (
            block.is_title and nodes[block.node].section != ELSEWHERE
        )
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        text_lengths[parent] += text_lengths[index]
        has_title[parent] |= has_title[index]
        has_main[parent] |= has_main[index]
    is_content = [True]
    for index, node in enumerate(nodes[1:], 1):
        may_wrap = node.tag not in _BOILERPLATE_TAGS and node.tag != "header"
        is_wrapper = may_wrap and (
            has_main[index]
            or (has_title[index] and 2 * text_lengths[index] > text_lengths[0])
        )
        is_content.append(is_content[node.parent] and (is_wrapper or not node.marked))
    return is_content
