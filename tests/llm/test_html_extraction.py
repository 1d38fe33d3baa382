"""Tests for tree matching, wrapper induction and article extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbpulse.llm import tree_matching
from curbpulse.llm.html_extraction import extract_articles
from curbpulse.llm.page_trees import Node, parse_page
from curbpulse.llm.queries import page_articles
from curbpulse.llm.tree_matching import TemplateNode, match_trees
from curbpulse.llm.wrappers import SiteWrapper
from curbpulse.sources.tables import create_small_table
from tests.llm.support import (
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract(*pages: str) -> list[str]:
    trees = [parse_page(page) for page in pages]
    return list(map(SiteWrapper(trees).extract, trees))


def generate_article(seed: int) -> list[str]:
    return [
        generate_text(4, seed),
        *(generate_text(25, 1000 * seed + line) for line in range(1, 3 + seed % 3)),
    ]


def unmarked_page(seed: int) -> str:
    """Build a page with no semantic markup and more boilerplate than article text."""
    title, *paragraphs = generate_article(seed)
    return f"""<div class="a"><div class="b">{generate_text(200, 901)}</div>
        {f'<div class="z">{generate_text(5, 902)}</div>' if seed % 2 else ""}
        <div class="c"><a href="/1">{generate_text(3, 500 + seed)}</a> | <a href="/2">{generate_text(3, 600 + seed)}</a></div>
        <div class="d"><h2>{title}</h2><div class="e">Printed on recycled pixels</div><p>{"<p>".join(paragraphs)}</div>
        <div class="f">{generate_text(6, 700 + seed)}</div><div class="g"><p>{generate_text(60, 903)}</p></div></div>"""


def test_tree_matching_preserves_order_and_hierarchy():
    def build_template(node):
        template_node = TemplateNode(node)
        template_node.children = [build_template(child) for child in node.children]
        return template_node

    template = build_template(
        parse_page("<h2>a</h2><div><h3>b</h3><p>c</p></div><pre>d</pre>")
    )
    match = match_trees(
        template,
        parse_page("<div><h3>e</h3><pre>f</pre><p>g</p></div><h2>h</h2><pre>i</pre>"),
    )
    assert match.size == 5 and {
        node_idx: template_idx for node_idx, (template_idx, _) in match.children.items()
    } == {0: 1, 2: 2}


def test_removes_boilerplate_inside_long_article():
    def render_sections(lines: list[str]) -> str:
        return "".join(
            f"<h2>{title}</h2><p>{body}</p>"
            for title, body in zip(lines[::2], lines[1::2])
        )

    articles = [
        [generate_text(8, 1000 * seed + line) for line in range(200 + 20 * seed)]
        for seed in range(3)
    ]
    notice = "<div class=e>Printed on recycled pixels</div>"
    pages = [
        f"<article>{render_sections(lines[:100])}{notice}{render_sections(lines[100:])}</article>"
        for lines in articles
    ]
    assert extract(*pages) == ["\n".join(lines) for lines in articles]


def test_row_wise_alignment_matches_pairwise_alignment(monkeypatch):
    rng = random.Random(0)

    def generate_tree(depth: int) -> Node:
        children = [
            generate_tree(depth - 1) for _ in range(rng.randrange(3 * depth + 1))
        ]
        blocks = [] if children else rng.sample("uvwxyz", 2)
        return Node(
            rng.choice(["div", "p"]),
            rng.choice(["", "", "a", "b", "c", "d"]),
            blocks,
            0,
            children,
        )

    def build_template(node: Node) -> TemplateNode:
        template_node = TemplateNode(node)
        template_node.children = [build_template(child) for child in node.children]
        template_node.votes.update(node.blocks)
        return template_node

    cases = [(build_template(generate_tree(3)), generate_tree(3)) for _ in range(300)]
    monkeypatch.setattr(tree_matching, "FEW_PAIRS", 10**9)
    expected = [match_trees(*case) for case in cases]
    monkeypatch.setattr(tree_matching, "FEW_PAIRS", 0)
    monkeypatch.setattr(tree_matching, "KEPT_ROWS", 3)
    assert [match_trees(*case) for case in cases] == expected


@pytest.mark.parametrize("count", [2, 3, 12])
def test_treats_constant_nodes_as_boilerplate_and_varying_nodes_as_content(count):
    seeds = range(1, count + 1)
    assert extract(*map(unmarked_page, seeds)) == [
        "\n".join(generate_article(seed)) for seed in seeds
    ]
    assert extract(unmarked_page(1)) != ["\n".join(generate_article(1))]


def test_duplicate_pages_and_incidental_overlap_are_not_boilerplate():
    assert extract(*["<div><p>Only text</p></div>"] * 6) == ["Only text"] * 6
    small_sample = [f"{generate_text(20, seed)}\nAs ever." for seed in range(4)]
    revisions = [
        f"{generate_text(30, 9)}\n{generate_text(9, seed)}" for seed in range(8)
    ]
    for bodies in (small_sample, revisions):
        pages = [
            f"<article><h1>News</h1><p>{'<p>'.join(body.splitlines())}</article>"
            for body in bodies
        ]
        assert extract(*pages) == [f"News\n{body}" for body in bodies]


def test_removes_sentence_repeated_in_every_site_article():
    pages = [
        f"<article><h2>Method</h2><p>{generate_text(20, seed)}<p>Thanks for reading.</article>"
        for seed in range(8)
    ]
    assert extract(*pages) == [
        f"Method\n{generate_text(20, seed)}" for seed in range(8)
    ]


@pytest.mark.parametrize("count", [1, 6])
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{thread}</div><div><p>{teaser}</p></div>",
        "<div class=x><h1>{title}</h1><div class=y>{body}</div><div class=z>{thread}</div></div>",
        "<div class=c4ad1f><h1>{title}</h1>{body}<div class={generated}><h3>Yours</h3>{thread}</div></div>",
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}<tr><td>All rights kept</table>",
        "<div><h1><a href=/>Site</a></h1></div><div><div><h2>{title}</h2>{body}</div><div>{teaser}</div></div>",
        "<div><h1>{title}</h1>{boxed}</div><div>{menu}</div>",
        "<article><h1>{title}</h1>{body}<article><p>{teaser}</p></article></article>",
    ],
    ids=range(7),
)
def test_removes_varying_menus_teasers_and_comments(layout, count):
    def render_page(seed: int) -> str:
        title, *paragraphs = generate_article(seed)
        return layout.format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            boxed="".join(
                f"<div class=part><p>{paragraph}</p></div>" for paragraph in paragraphs
            ),
            menu=" | ".join(
                f"<a href=/>{word}</a>" for word in generate_text(6, -seed).split()
            ),
            thread="".join(
                f"<div class=t><b>{generate_text(1, n)}</b><p>{generate_text(20, n + seed)}</div>"
                for n in range(50, 54)
            ),
            teaser=generate_text(12, 100 + seed),
            generated=generate_text(1, 200 + seed),
        )

    seeds = range(1, count + 1)
    assert extract(*map(render_page, seeds)) == [
        "\n".join(generate_article(seed)) for seed in seeds
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#233;&#x41;<b>c</b>d</p><p></p>e<br>f",
            "a b &lt; éAcd\ne\nf",
        ),
        (
            "<title>t</title><style>p{}</style><p>a<script>'</p>'</script>b<!-- c --><span hidden>d</span></p>",
            "ab",
        ),
        ("<article><p><b>a<br><p>b</i><ul><li>c<li>d</ul>", "a\nb\nc\nd"),
        ("<article><table><tr><td>e<td>f<tr><td>g</table>", "e\nf\ng"),
        ("<div class='has-sidebar'><p>a</p><div class='sidebar'>b</div></div>", "a"),
        (
            "<header><h1>Site</h1></header><article><header><h1>a</h1>by me</header><p>b</p><footer>c</footer>",
            "a\nb",
        ),
        (
            "<nav>a</nav><main><p>b</p><aside>c</aside><form>d<button>e</button></form></main><footer>f</footer>",
            "b",
        ),
        (
            "<div id='cookieNotice'>a</div><div class='post'><p>b</p><div class='ad-box'>c</div><p>d</p></div>",
            "b\nd",
        ),
        (
            f"<article><p>a</p></article><section id='comments'><article><p>{generate_text(90, 1)}</p></article></section>",
            "a",
        ),
        (
            "<form><div class='layout with-sidebar'><h1>a</h1><p>b</p><div class='sidebar'>c</div></div></form>",
            "a\nb",
        ),
        (
            "<article><p>see <a href='/'>this</a></p><ul><li><a href='/'>More</a></ul></article>",
            "see this",
        ),
        (
            f"<div class='t'><h1>a</h1></div><div class='b'><p>{generate_text(30, 1)}</p></div>",
            f"a\n{generate_text(30, 1)}",
        ),
        ("<nav><a href='/'>a</a></nav><article></article><footer>b</footer>", ""),
        ("<div>" * 5000 + "a<p>b", "a\nb"),
        (f"<![odd]>a &#{'9' * 5000}; 1 < 2", "a � 1 < 2"),
    ],
    ids=lambda text: text[:20],
)
def test_single_page_uses_markup_heuristics(page, text):
    assert extract(page) == [text]


TAGS = "p div a b li td h1 article main nav header form script title svg br".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += ["<p hidden>", "<div/>", "<!--", "<", "&", "x", " y "]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(pages):
    assert all(
        block and block == block.strip()
        for text in extract(*pages)
        if text
        for block in text.split("\n")
    )


def test_handles_edge_case_rows_and_skewed_host(spark):
    long_article = [generate_text(5, seed) for seed in range(6000)]
    sections_html = "".join(
        f"<h2>{title}</h2><p>{body}</p>"
        for title, body in zip(long_article[::2], long_article[1::2])
    )
    cases = [
        (
            n,
            f"https://Hot.example:{n}/",
            unmarked_page(n),
            "\n".join(generate_article(n)),
        )
        for n in range(1, 100)
    ]
    cases += [
        (100, None, None, ""),
        (101, "no url", "", ""),
        (None, None, "<p>a", "a"),
        (102, "", "<p>a<p>b", "a\nb"),
    ]
    cases += [
        (
            103,
            "http://long.example/",
            f"<article>{sections_html}</article>",
            "\n".join(long_article),
        )
    ] * 2
    pages_df = with_clashing_columns(
        create_small_table(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        "text",
        "host",
        "tree",
    )
    assert sorted_rows(extract_articles(pages_df, 16)) == sorted_rows(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_page_articles_query_returns_article_for_each_page(spark, medium):
    expected = []
    for page_id, url, page in read_table_rows(
        medium, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(page_articles(spark, medium)) == sorted_rows(expected)
