"""Wrapper induction: infer the template shared by a site's pages and locate the article within it.

Each page's tree is aligned to the template tree, and its unmatched nodes are merged in. Text that is constant
in a template node is boilerplate, and text that varies is content. Menus, teasers and comments vary too, so
the article is taken to be the subtree where the variable text is concentrated around the headline.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from curbpulse.llm.page_trees import HEADINGS, PROSE_TAGS, Node
from curbpulse.llm.tree_matching import NO_MATCH, Match, TemplateNode, match_trees

# Text is boilerplate if this fraction of a site's distinct pages have it in the same template node.
CONSTANT_SHARE = 0.8
# Articles can share sentences by chance, so prose is boilerplate only if it is on all pages, and at least this many.
MIN_PAGES_TO_CLASSIFY_PROSE = 5
# A page sharing this fraction of its text with an earlier page is a duplicate, and is excluded from boilerplate votes.
DUPLICATE_SHARE = 0.9
MENU_LINK_SHARE = 0.6
# Fraction of the variable text a container needs to be selected as the article, without and with the headline.
DOMINANT_SHARE = 0.6
HEADED_SHARE = 0.25


def _is_prose(node: Node) -> bool:
    return (
        not node.name
        and (not node.tag or node.tag in PROSE_TAGS)
        or node.tag in HEADINGS
    )


def _structure_signature(node: Node) -> tuple:
    return (
        node.tag,
        node.name,
        frozenset((child.tag, child.name) for child in node.children),
    )


def _is_record_list(node: Node) -> bool:
    """Return whether a container holds repeated multi-field records, such as comments with their authors."""
    if any(child.tag == "h1" for child in node.children):
        return False
    signature_counts = Counter(
        _structure_signature(child)
        for child in node.children
        if child.tag in ("div", "li")
        and any(field.tag in ("", "div") and field.blocks for field in child.children)
    )
    return any(
        count > 1 and len(fields) > 1
        for (_, _, fields), count in signature_counts.items()
    )


class SiteWrapper:
    """A wrapper induced from a set of pages from one site, used to extract their articles."""

    def __init__(self, pages: Sequence[Node]):
        self._slot_of: dict[int, TemplateNode] = {}
        root, unique_pages = TemplateNode(pages[0]), []
        for page in pages:
            blocks = {block for node in page.walk() for block in node.blocks}
            overlap_limit = DUPLICATE_SHARE * sum(map(len, blocks))
            is_unique = bool(blocks) and all(
                sum(map(len, blocks & other)) < overlap_limit for other in unique_pages
            )
            if is_unique:
                unique_pages.append(blocks)
            self._merge(root, page, match_trees(root, page), is_unique)
        self._quorum = max(2, CONSTANT_SHARE * len(unique_pages))
        self._prose_quorum = max(MIN_PAGES_TO_CLASSIFY_PROSE, len(unique_pages))
        self._content: dict[int, list[str]] = {}
        for page in pages:
            self._weigh(page, False)

    def extract(self, page: Node) -> str:
        """Return the article of one of the input pages as newline-separated blocks in document order."""
        region = self._region(page)
        headline = []
        if not self._has_headline(region) and region.tag != "article":
            for node in page.walk():
                if node is region:
                    break
                if (
                    node.tag == "h1"
                    and self._has_headline(node)
                    and not node.link_chars
                ):
                    headline = list(self._blocks(node))
        children = self._without_appendices(region.children)
        blocks = (block for child in children for block in self._blocks(child))
        return "\n".join([*headline, *self._content[id(region)], *blocks])

    def _merge(
        self, template_node: TemplateNode, node: Node, match: Match, count_votes: bool
    ) -> None:
        self._slot_of[id(node)] = template_node
        template_node.pages += 1
        template_node.own_chars += node.chars
        if count_votes:
            template_node.votes.update(set(node.blocks))
        merged, next_index = [], 0
        for child_index, child in enumerate(node.children):
            template_index, child_match = match.children.get(
                child_index, (None, NO_MATCH)
            )
            if template_index is None:
                merged.append(TemplateNode(child))
            else:
                merged += template_node.children[next_index : template_index + 1]
                next_index = template_index + 1
            self._merge(merged[-1], child, child_match, count_votes)
        template_node.children = merged + template_node.children[next_index:]

    def _weigh(self, node: Node, in_article: bool) -> int:
        """Identify the content blocks in the node's subtree and add their lengths to the template nodes."""
        in_article = in_article or node.tag == "article"
        content = self._content[id(node)] = self._varying(node, in_article)
        char_count = sum(map(len, content)) + sum(
            self._weigh(child, in_article) for child in node.children
        )
        self._slot_of[id(node)].varying_chars += char_count
        return char_count

    def _varying(self, node: Node, in_article: bool) -> list[str]:
        """Return the node's text blocks, excluding menus and boilerplate."""
        template_node = self._slot_of[id(node)]
        is_prose = _is_prose(node) or node.tag == "article"
        if node.tag in HEADINGS:
            return node.blocks
        may_be_menu = not (in_article and is_prose) or node.tag == "li"
        if may_be_menu and node.link_chars >= MENU_LINK_SHARE * node.chars:
            return []
        variable_blocks = [
            block for block in node.blocks if template_node.votes[block] < self._quorum
        ]
        if not is_prose or not (variable_blocks or in_article):
            return variable_blocks
        boilerplate = {
            block
            for block in node.blocks
            if template_node.votes[block] >= self._prose_quorum
        }
        is_same_article = (
            in_article
            and 2 * sum(map(len, boilerplate)) * template_node.pages
            > template_node.own_chars
        )
        return [
            block
            for block in node.blocks
            if is_same_article or block not in boilerplate
        ]

    def _blocks(self, region: Node) -> Iterator[str]:
        return (block for node in region.walk() for block in self._content[id(node)])

    def _has_headline(self, region: Node) -> bool:
        """Return whether the region has a page-specific ``h1``, as opposed to the site name."""
        h1_nodes = (
            h1_node
            for node in region.walk()
            if node.tag == "h1"
            for h1_node in node.walk()
        )
        return any(
            self._slot_of[id(node)].votes[block] < self._quorum
            for node in h1_nodes
            for block in node.blocks
        )

    def _has_paragraphs(self, siblings: Sequence[Node]) -> bool:
        return any(node.tag == "p" and any(self._blocks(node)) for node in siblings)

    def _weight(self, node: Node) -> float:
        template_node = self._slot_of[id(node)]
        return template_node.varying_chars / template_node.pages

    def _without_appendices(self, siblings: list[Node]) -> list[Node]:
        """Drop record lists and articles that follow more than ``HEADED_SHARE`` of the siblings' variable text."""
        body_nodes = []
        preceding_weight = 0.0
        total_weight = sum(map(self._weight, siblings))
        for node in siblings:
            if not (
                preceding_weight > HEADED_SHARE * total_weight
                and (node.tag == "article" or _is_record_list(node))
            ):
                body_nodes.append(node)
                preceding_weight += self._weight(node) * (node.tag not in HEADINGS)
        return body_nodes

    def _region(self, page: Node) -> Node:
        """Return a plausible ``<article>`` element, falling back to the deepest container of the article."""
        region = max(
            (node for node in page.walk() if node.tag == "main"),
            key=self._weight,
            default=page,
        )
        if articles := [node for node in region.walk() if node.tag == "article"]:
            article = max(
                articles,
                key=lambda node: (self._has_headline(node), self._weight(node)),
            )
            is_only_candidate = len(articles) == 1 and not self._has_headline(region)
            if (
                is_only_candidate
                or self._has_headline(article)
                or 3 * self._weight(article) >= self._weight(region)
            ):
                return article
        while (container := self._article_box(region)) is not None:
            region = container
        return region

    def _article_box(self, region: Node) -> Node | None:
        """Return the child that contains the whole article, if any."""
        children = self._without_appendices(region.children)
        total_weight = sum(map(self._weight, children))
        for child in children:
            has_body = any(
                self._content[id(node)] and node.tag not in HEADINGS
                for node in child.walk()
            )
            if (
                has_body
                and self._weight(child) >= HEADED_SHARE * total_weight
                and self._has_headline(child)
            ):
                break
        else:
            child = max(children, key=self._weight, default=None)
            if (
                child is None
                or self._has_paragraphs(children)
                or self._weight(child) <= DOMINANT_SHARE * total_weight
            ):
                return None
        is_repeated = (child.name or child.tag == "section") and list(
            map(_structure_signature, children)
        ).count(_structure_signature(child)) > 1
        return None if is_repeated or child.tag in HEADINGS else child
