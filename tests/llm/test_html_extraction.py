"""Tests for HTML main-text extraction. All pages, hosts and reader comments are synthetic."""

from __future__ import annotations

import html
import random
import re
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import html_extraction, queries
from starsift.llm.html_extraction import extract_main_text, infer_wrappers
from starsift.llm.main_text import find_article_blocks
from starsift.llm.wrappers import WrapperNode, read_page, merge_nodes
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    generate_text,
    with_extra_columns,
)

PAGE_LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    '<div class="share-box">{noise}</div></article><section id="comments">{comments}</section></main>'
    "<aside><p>{noise}</p></aside><form><label>Mail</label></form><footer>{noise}</footer>",
    "named": '<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-bar">{noise}</div>'
    '<div class="post"><h1>{title}</h1><div class="entry">{body}<span class="ad">{noise}</span></div></div>'
    '<div class="sidebar">{noise}</div><div class="comments">{comments}</div></div>',
    "opaque": '<div class="qa">{menu}</div><div class="qb">{fixed}</div><div class="qc"><h1>{title}</h1>{body}'
    '<div class="qg">Tell your friends</div><div class="qd">{comments}</div></div><div class="qe"><p>{noise}</div>',
    "table": '<form><table><tr><td class="l">{menu}<td class="m"><h1>{title}</h1>{body}'
    '<td class="r">{noise}</table></form>',
    "flat": '{menu}<h1>{title}</h1>{body}<p class="z">{fixed}<div>{noise}</div>',
}
# Layouts where separating the article from boilerplate relies mostly on comparing pages from the same host.
NON_SEMANTIC_LAYOUTS = {
    "split_by_advert": '<div class="c">{h1}<div class="t">{lead}</div><div class="ad">{noise}</div>'
    '<div class="t">{rest}</div></div><div class="e">{fixed}</div>',
    "lead_in_own_box": '<main><div class="h">{h1}</div><div class="l">{lead}</div><div class="t">{rest}</div></main>',
    "distant_headline": '<div id="c"><div class="t">{h1}</div><div class="w"><div class="i">{lead}{rest}</div></div>',
    "second_rank_headline": '<div id="header"><h1>Site</h1></div><div class="p"><h2>{title}</h2><div>{lead}{rest}',
    "linked_headline": '<div class="b"><h1><a href="/self">{title}</a></h1>{lead}{rest}</div>',
    "like_boxes": "<div>{menu}</div><div>{h1}{lead}{rest}</div><div><h3>Views</h3>{records}</div><div>{fixed}</div>",
    "like_cells": "<table><tr><td>{fixed}<tr><td>{menu}<td>{h1}{lead}{rest}<td>{noise}<tr><td>{fixed}</table>",
    "comments_in_article": '<article>{h1}{lead}{rest}<div class="z"><h3>Views</h3>{records}</div></article>',
    "comments_as_prose": '<div class="b">{h1}{lead}{rest}</div><div class="c"><h3>Readers say</h3>{remarks}</div>',
    "notices_as_paragraphs": '<div class="a">{menu}</div><div class="b">{h1}<p>{fixed}{lead}{rest}<p>{fixed}</div>',
    "lead_in_header": '<article><header>{h1}<p class="by">By {title}</p>{lead}</header>{rest}</article>',
    "named_after_its_sidebar": '<div class="sidebar-right"><div class="c">{h1}{lead}{rest}</div>'
    '<div class="sidebar">{noise}</div></div><div class="comments">{records}</div>',
    "named_after_its_comments": '<article class="comments-open">{h1}{lead}{rest}</article><div>{records}</div>',
    "article_as_widget": '<div class="widget"><div class="p"><h3>{title}</h3><div class="b">{lead}{rest}</div></div>'
    '<div class="comments">{records}</div></div><div class="s"><div class="widget">{noise}</div></div>',
    "comments_as_list": '<div class="m">{h1}{lead}{rest}<h3>Views</h3><ol>{items}</ol></div>',
    "microdata": '<div class="b">{h1}<div itemprop="articleBody">{lead}{rest}</div></div><div>{remarks}{remarks}</div>',
    "headlines_in_furniture": '<div class="b">{h1}{lead}{rest}</div><aside><h1>{noise}</h1>{remarks}</aside>',
}


def make_non_semantic_page(layout, seed):
    """Return a page's HTML and expected article text. The article is usually shorter than the comments."""
    rng = random.Random(seed)
    title = generate_text(seed, 5)
    blocks = [
        generate_text(100 * seed + i, rng.randint(8, 60))
        for i in range(rng.randint(2, 7))
    ]
    comments = [
        generate_text(-1 - 7919 * seed - i, rng.randint(20, 90))
        for i in range(rng.randint(0, 8))
    ]
    page_html = NON_SEMANTIC_LAYOUTS[layout].format(
        title=title,
        h1=f"<h1>{title}</h1>",
        lead=f"<p>{blocks[0]}</p>",
        rest="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="<ul>"
        + "".join(
            f'<li><a href="/{i}">{generate_text(seed + i, 2)}</a>' for i in range(5)
        )
        + "</ul>",
        records="".join(
            f'<div class="k"><h4>{comment[:5]}</h4><p>{comment}</p></div>'
            for comment in comments
        ),
        items="".join(
            f"<li><h4>{comment[:5]}</h4><p>{comment}</p></li>" for comment in comments
        ),
        remarks="".join(f"<p>{comment}</p>" for comment in comments),
        noise=generate_text(9000 + seed, 15),
        fixed=generate_text(7, 120),
    )
    return page_html, " ".join([title, *blocks])


def make_page(layout, seed):
    """Return a page's HTML and expected article text."""
    blocks = [generate_text(100 * seed + i, 25) for i in range(2 + seed % 4)]
    body_html = PAGE_LAYOUTS[layout].format(
        title=generate_text(seed, 5),
        body="".join(
            f"<h2>{block}</h2>" if i % 2 and seed % 3 else f"<p>{block}"
            for i, block in enumerate(blocks)
        ),
        menu="<ul>"
        + "".join(
            f'<li><a href="/{i}">{generate_text(seed + i, 2)}</a>'
            for i in range(3 + seed % 3)
        )
        + "</ul>",
        comments="".join(
            f'<div class="k"><h4>{generate_text(i, 1)}</h4><p>{generate_text(seed + i, 30)}</div>'
            for i in range(seed % 5)
        ),
        noise=generate_text(9000 + seed, 15),
        fixed=generate_text(7, 200),
    )
    head = '<!DOCTYPE html><html><head><title>t</title><script>var s="</p>";</script></head><body>'
    return head + body_html, " ".join([generate_text(seed, 5), *blocks])


def extract_single_page(source):
    page_tree, blocks = read_page(source)
    return " ".join(blocks[i] for i in find_article_blocks(page_tree))


def extract_with_host_wrapper(sources):
    wrapper = WrapperNode.from_json(
        merge_nodes([read_page(source)[0] for source in sources]).to_json()
    )
    pages = map(read_page, sources)
    return [
        " ".join(
            blocks[i] for i in find_article_blocks(merge_nodes([wrapper, page_tree]))
        )
        for page_tree, blocks in pages
    ]


def prune_wrapper(wrapper: WrapperNode, max_nodes: int) -> WrapperNode:
    """Drop the nodes that appear on the fewest pages until at most ``max_nodes`` remain."""
    page_counts = sorted((node.pages for node in wrapper.walk()), reverse=True)

    def prune(node: WrapperNode) -> WrapperNode:
        return replace(
            node,
            children=[
                prune(child)
                for child in node.children
                if child.pages > page_counts[max_nodes]
            ],
        )

    return prune(wrapper) if len(page_counts) > max_nodes else wrapper


def make_class_name(n):
    """Encode a number as letters, because digits in class names are ignored."""
    return "z" + str(n).translate(str.maketrans("0123456789", "bcfgjkqvwx"))


def create_pages_df(spark, rows, num_partitions=3):
    return create_local_df(
        spark, rows, "url string, html string, expected string"
    ).repartition(num_partitions)


def test_merge_generalizes_mismatches_to_text_fields_optionals_and_repeats():
    pages = [
        "<h3>Books</h3><p>Ann</p><dl><dt>a<dd>b</dl>",
        "<h3>Books</h3><p>Bo</p><pre>new</pre><dl><dt>c<dd>d<dt>e<dd>f</dl>",
    ]
    assert merge_nodes([read_page(source)[0] for source in pages]).expression() == (
        "<body><h3>#fixed</><p>#text</>(<pre>#fixed</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>caf&eacute; &amp;lt; &#65;&#x42;\n\t un<b>bro</b>ken<br>next",
            "café &lt; AB unbroken next",
        ),
        (
            '<P title="a > b">1 < 2<!-- <p>no --></P><STYLE>p{}</STYLE><p hidden>no<p>3',
            "1 < 2 3",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><article>no</article></article>",
            "a b c d e",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ('<p>a <span class="ad">x <span>y</span> z</span> b', "a b"),
        ("plain text<script>never closed", "plain text"),
        pytest.param(
            "<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �", id="deep"
        ),
        pytest.param(
            "<p>word<h2>x</h2>" * 20_000, " ".join(["word x"] * 20_000), id="long"
        ),
    ],
)
def test_extracts_text_from_single_page(source, expected):
    assert extract_single_page(source) == expected


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
def test_extracts_articles_from_non_semantic_layouts(layout):
    sources, articles = zip(*(make_non_semantic_page(layout, n) for n in range(1, 21)))
    assert extract_with_host_wrapper(sources) == list(articles)


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_articles_from_host_with_two_layouts(layout):
    sources, articles = zip(
        *(make_page(layout if n % 2 else "semantic", n) for n in range(11, 31))
    )
    assert extract_with_host_wrapper(sources) == list(articles)


def test_keeps_plain_list_under_template_heading():
    sources = [
        f"<div><h1>Dish {n}</h1><p>Story {n}<h3>Steps</h3><ol><li>a{n}<li>b{n}</ol></div>"
        for n in range(20)
    ]
    assert all(
        text.endswith(f"a{n} b{n}")
        for n, text in enumerate(extract_with_host_wrapper(sources))
    )


def test_keeps_paragraphs_shared_across_article_versions():
    sources = [
        f"<article><h1>Title</h1><p>start<p>version {n}<p>end</article>"
        for n in range(20)
    ]
    assert extract_with_host_wrapper(sources) == [
        f"Title start version {n} end" for n in range(20)
    ]


MALFORMED_HTML_STRATEGY = st.lists(
    st.sampled_from(
        ["<p>", "</p>", "<div>", "</div>", "<li>", "<h1>", "<h2>", "a", "b", "<", '"']
    )
)


@given(st.lists(MALFORMED_HTML_STRATEGY, min_size=1))
def test_extracted_text_is_subsequence_of_page_words(token_lists):
    sources = ["".join(tokens) for tokens in token_lists]
    for source, text in zip(sources, extract_with_host_wrapper(sources)):
        words = iter(" ".join(read_page(source)[1]).split())
        assert all(word in words for word in text.split())


@given(st.lists(MALFORMED_HTML_STRATEGY, min_size=2))
def test_alignment_preserves_all_page_blocks(token_lists):
    *other_pages, (page_tree, blocks) = (
        read_page("".join(tokens)) for tokens in token_lists
    )
    full_wrapper = merge_nodes([tree for tree, _ in other_pages])
    for wrapper in (full_wrapper, prune_wrapper(full_wrapper, 10)):
        merged = merge_nodes([WrapperNode.from_json(wrapper.to_json()), page_tree])
        assert sorted(i for node in merged.walk() for i in node.blocks or ()) == list(
            range(len(blocks))
        )


@pytest.mark.parametrize("broadcast_bytes", [0, html_extraction.BROADCAST_BYTES])
def test_handles_multiple_hosts_and_edge_case_rows(
    spark, eager_salting, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (f"https://{layout}.example.org:8080/{n}", *make_page(layout, n))
        for layout in PAGE_LAYOUTS
        for n in range(1, 13)
    ]
    rows += [("http://copies.example.org/", *make_page("semantic", 3))] * 6
    rows += [
        (None, *make_page("named", 4)),
        ("no url", *make_page("semantic", 4)),
        (None, None, ""),
        (rows[0][0], "", ""),
    ]
    result = extract_main_text(
        with_extra_columns(create_pages_df(spark, rows))
    ).collect()
    assert (
        len(result) == len(rows)
        and [row.url for row in result if row.text != row.expected] == []
    )
    assert_extra_columns_preserved(result)


def test_opaque_layout_requires_multiple_pages():
    source, article = make_page("opaque", 4)
    assert extract_single_page(source) != article


def test_wrapper_with_over_a_thousand_nodes_is_not_truncated(spark):
    links = "".join(
        f'<div class="{make_class_name(i)}"><a href="/{i}">Topic {i}</a></div>'
        for i in range(600)
    )
    pages = (make_non_semantic_page("notices_as_paragraphs", n) for n in range(1, 13))
    rows = [
        ("http://large.example.org/", f"<nav>{links}</nav>{source}", article)
        for source, article in pages
    ]
    full_wrapper = merge_nodes([read_page(source)[0] for _, source, _ in rows])
    assert len(list(full_wrapper.walk())) > 1200
    assert (
        infer_wrappers(create_pages_df(spark, rows)).first().wrapper
        == full_wrapper.to_json()
    )
    result = extract_main_text(create_pages_df(spark, rows)).collect()
    assert len(result) == len(rows) and all(row.text == row.expected for row in result)


def test_removes_boilerplate_from_host_with_many_layouts(spark):
    def make_row(layout_id, seed):
        title = generate_text(seed, 5)
        blocks = [generate_text(100 * seed + i, 25) for i in range(2)]
        body = "".join(f"<p>{block}" for block in [*blocks, generate_text(-1, 20)])
        source = (
            f'<div class="{make_class_name(layout_id)}"><h1>{title}</h1>{body}</div>'
        )
        return f"http://varied.example.org/{seed}", source, " ".join([title, *blocks])

    rows = [make_row(n % 250, n) for n in range(2, 2002)]
    result = extract_main_text(create_pages_df(spark, rows)).collect()
    assert (
        len(result) == len(rows)
        and sum(row.text != row.expected for row in result) == 0
    )


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (f"http://Mixed.example.org/{n}", *make_page(layout, n))
        for layout in PAGE_LAYOUTS
        for n in range(20)
    ]
    baseline, repartitioned = (
        infer_wrappers(create_pages_df(spark, rows, num_partitions)).collect()
        for num_partitions in (1, 7)
    )
    assert baseline == repartitioned and count_rows(baseline, "host", "pages") == {
        ("mixed.example.org", 100): 1
    }
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_html_main_text_query_returns_article_element_text(spark, sample_dir):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*?)(</article>|$)", source, re.DOTALL)[1]
        return " ".join(
            html.unescape(re.sub("</?(p|h1|br|b)>", " ", inner_html)).split()
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    }
    assert {
        row.page_id: row.text
        for row in queries.html_main_text(spark, sample_dir).collect()
    } == expected
