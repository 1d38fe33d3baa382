"""Parse web pages into compact trees of visible text blocks, removing boilerplate identified by the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "div section article main center address details summary fieldset hgroup".split()
    )
)
HIDDEN_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Void elements, and document-level elements whose content belongs directly to the page.
IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

# Words in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer contentinfo copyright legal disclaimer
    sidebar side aside complementary widget related recommended trending share sharing social
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    comment comments reply replies discussion
    """.split())

MAX_DEPTH = 100

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\b[A-Za-z]*+(?:\d++[A-Za-z]|\d{3})[A-Za-z0-9]*")
# Classes such as has-sidebar and tag-social describe the surrounding layout or the topic, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """An element with ``children``, or a leaf with the text ``blocks`` of adjacent siblings of equal tag and name."""

    tag: str
    name: str
    blocks: list[str]
    link_chars: int
    children: list["Node"]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def chars(self) -> int:
        """The length of this node's text, excluding descendants."""
        return sum(map(len, self.blocks))


def _extract_name_words(names: str) -> list[str]:
    """Split class, id and role values into lowercase words, skipping modifiers and auto-generated names."""
    return [
        word.lower()
        for word in _NAME_WORD.findall(
            _GENERATED_NAME.sub("", _LAYOUT_MODIFIER.sub("", names))
        )
    ]


class _OpenElement(NamedTuple):
    tag: str
    node: Node | None
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements, recovering from missing and unmatched end tags much as a browser does."""

    def __init__(self):
        super().__init__()
        self.root = Node("body", "", [], 0, [])
        self.furniture: set[int] = set()
        self._open = [_OpenElement("body", self.root, False)]
        self._block_levels = [0]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IGNORED_TAGS:
            return
        if tag in BREAK_TAGS or tag in BLOCK_TAGS:
            self._end_block()
        if tag in BREAK_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = _extract_name_words(names) if attrs else []
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or tag not in HEADINGS
            and not BOILERPLATE_WORDS.isdisjoint(words)
        )
        if tag in BLOCK_TAGS:
            role = "main" if attributes.get("role") == "main" else tag
            name = "".join(_NAME_WORD.findall(names)[:1])
            self._open_block(
                tag, Node(role, name.lower(), [], 0, []), is_hidden, is_boilerplate
            )
        else:
            is_excluded = (
                is_hidden
                or tag in HIDDEN_TAGS
                or is_boilerplate
                and not self._open_tags["pre"]
            )
            self._open.append(
                _OpenElement(tag, None, is_excluded or self._open[-1].is_unseen)
            )
        self._open_tags[tag] += 1

    def _open_block(
        self, tag: str, node: Node, is_hidden: bool, is_boilerplate: bool
    ) -> None:
        if not any(
            self._open_tags[hidden_tag]
            for hidden_tag in ("noscript", "template", "button", "object")
        ):
            while self._open[self._block_levels[-1]].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._block_levels[-1])
        parent = self._open[self._block_levels[-1]].node
        is_excluded = is_hidden or self._open[-1].is_unseen
        if is_excluded or len(self._block_levels) > MAX_DEPTH:
            # Elements beyond MAX_DEPTH only delimit text blocks, which attach to the deepest node.
            node = parent
            is_excluded = is_excluded or is_boilerplate
        else:
            parent.children.append(node)
            if is_boilerplate:
                self.furniture.add(id(node))
        self._block_levels.append(len(self._open))
        self._open.append(_OpenElement(tag, node, is_excluded))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            stop_level = (
                0 if tag in BLOCK_TAGS or tag in HIDDEN_TAGS else self._block_levels[-1]
            )
            levels = (
                level
                for level in range(len(self._open) - 1, stop_level, -1)
                if self._open[level].tag == tag
            )
            self._close_from(next(levels, len(self._open)))

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._close_from(self._block_levels[-1] + 1)
        self._store_text()

    def _close_from(self, level: int) -> None:
        if level <= self._block_levels[-1] and not self._open[level].is_unseen:
            self._store_text()
        while len(self._open) > level:
            self._open_tags[self._open.pop().tag] -= 1
        while self._block_levels[-1] >= level:
            self._block_levels.pop()

    def _end_block(self) -> None:
        if not self._open[-1].is_unseen:
            self._store_text()

    def _store_text(self) -> None:
        if block := " ".join("".join(self._text).split()):
            self._open[self._block_levels[-1]].node.children.append(
                Node("", "", [block], self._link_chars, [])
            )
        self._text, self._link_chars = [], 0


def _compute_subtree_stats(node: Node) -> tuple[Counter[str], int]:
    """Return a subtree's landmark tag counts (``main``, ``article``, ``h1``) and total text length."""
    nodes = list(node.walk())
    return Counter(n.tag for n in nodes if n.tag in ("main", "article", "h1")), sum(
        n.chars for n in nodes
    )


def _encloses_article(node: Node, page_stats: tuple[Counter[str], int]) -> bool:
    """Return whether a node flagged as boilerplate wraps the main content, such as a form around the whole page."""
    (landmarks, chars), (page_landmarks, page_chars) = (
        _compute_subtree_stats(node),
        page_stats,
    )
    if (
        landmarks["main"]
        or landmarks["h1"]
        and landmarks["article"]
        and landmarks["h1"] == page_landmarks["h1"]
    ):
        return True
    is_container = (
        node.tag == "form"
        or node.tag not in BOILERPLATE_TAGS
        and node.name not in BOILERPLATE_WORDS
    )
    return (
        is_container
        and landmarks == page_landmarks
        and bool(landmarks)
        and 2 * chars > page_chars
    )


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, decoding character references, collapsing whitespace and ending blocks at line breaks."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REFERENCE.sub("�", html.removeprefix("﻿")).replace(
            "<![", "<!-["
        )
    )
    builder.close()
    page_stats = _compute_subtree_stats(builder.root)

    def simplify(node: Node, in_article: bool) -> Iterator[Node]:
        if id(node) in builder.furniture and not _encloses_article(node, page_stats):
            if in_article:
                # An article's own header is boilerplate except for its headline.
                title_tags = HEADINGS if node.tag == "header" else {"h1"}
                yield from (
                    title
                    for n in node.walk()
                    if n.tag in title_tags
                    for title in simplify(n, False)
                )
            return
        in_article = in_article or node.tag in ("article", "main")
        children = _merge_adjacent_leaves(
            [n for child in node.children for n in simplify(child, in_article)]
        )
        if len(children) == 1 and not children[0].tag:
            yield children[0]._replace(tag=node.tag, name=node.name)
        elif children or node.blocks or node.tag in ("body", "article"):
            yield node._replace(children=children)

    return next(simplify(builder.root, False))


def _merge_adjacent_leaves(siblings: list[Node]) -> list[Node]:
    """Merge consecutive leaves that have the same tag and name."""
    merged: list[Node] = []
    for node in siblings:
        if (
            merged
            and node.blocks
            and (last := merged[-1]).blocks
            and (last.tag, last.name) == (node.tag, node.name)
        ):
            last.blocks.extend(node.blocks)
            merged[-1] = last._replace(link_chars=last.link_chars + node.link_chars)
        else:
            merged.append(node)
    return merged
