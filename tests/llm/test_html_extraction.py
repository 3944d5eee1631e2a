"""Tests for HTML text extraction. All pages and hosts here are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from headway.llm.html_blocks import ContentZone, split_blocks
from headway.llm.html_extraction import (
    TOKEN_DTYPE,
    extract_main_text,
    find_min_length_runs,
    select_main_blocks,
)
from headway.llm.queries import page_texts
from tests.llm.support import make_random_text
from tests.support import sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a &amp;lt; <b>b</b>c\n d<br>e&#233; &copy", ["a &lt; bc d", "eé ©"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ("<p title='1 > 0'>1 < 2 <3</p></div></span>x<a href=", ["1 < 2 <3", "x"]),
        (
            "<svg/>a<button>Go</button><div hidden><p>b</div>c<script>never closed",
            ["a", "c"],
        ),
        ("<!-- never closed <p>a", []),
    ],
)
def test_split_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_assigns_zones_from_tags_roles_and_classes():
    page = """<body class="sidebar"><div class="has-sidebar">a<header>b</header><main>c<article><header>d</header>
        <p class=ad>e<p class="reading">f<div id="user-comments"><article>g</article></div></article></main>"""
    zones = [
        ContentZone.UNMARKED,
        ContentZone.FURNITURE,
        ContentZone.MAIN,
        ContentZone.ARTICLE,
        ContentZone.FURNITURE,
        ContentZone.ARTICLE,
        ContentZone.FURNITURE,
    ]
    assert [block.zone for block in split_blocks(page)] == zones


def test_detects_article_despite_enclosing_form_and_topic_classes():
    page = """<form>a<article class="post category-social tag-ads comments-open">b<form>c</form></article>
        <aside><form><article>d</article></form></aside></form>"""
    assert [block.zone for block in split_blocks(page)] == [
        ContentZone.FORM,
        ContentZone.ARTICLE,
        ContentZone.FORM,
        ContentZone.FURNITURE,
    ]


@pytest.mark.parametrize("share", [0.1, 0.3, 1.0])
def test_suffix_array_runs_match_brute_force(share):
    rng = random.Random(16)
    streams = [
        rng.choices([1, 2, 3, 259], k=rng.randint(0, 60)) + [3, 3, 0] for _ in range(20)
    ]

    def find_runs(stream: list[int]) -> set[tuple]:
        spans = (
            stream[a:b] for a in range(len(stream)) for b in range(a + 1, len(stream))
        )
        return {
            tuple(span)
            for span in spans
            if sum(t % 256 for t in span[:-1]) < 6 <= sum(t % 256 for t in span)
        }

    page_counts = Counter(run for stream in streams for run in find_runs(stream))
    unmarked_counts = Counter(
        run
        for n, stream in enumerate(streams)
        if n / 20 < share
        for run in find_runs(stream)
    )
    tokens = [
        np.array([(t, t % 256, n / 20 < share) for t in stream], TOKEN_DTYPE)
        for n, stream in enumerate(streams)
    ]
    flattened = sum(streams, [])
    actual = sorted(
        (tuple(flattened[start:stop]), *counts)
        for start, stop, *counts in zip(*find_min_length_runs(tokens, 6))
    )
    assert actual and actual == sorted(
        (run, count, unmarked_counts[run]) for run, count in page_counts.items()
    )


@pytest.mark.parametrize(
    ("page", "extra"),
    [
        (
            'Skip<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">{}!</div></div>',
            [],
        ),
        (
            'Skip<div class="content-sidebar-wrap"><p>{}</p><div class="sidebar">More</div></div>',
            [],
        ),
        ('<div>{}</div><div class="sidebar"><article>A teaser</article></div>', []),
        ("<div><p>{}</p></div><article>A teaser for another story</article>", []),
        (
            '<article>{}<section id="related-work">Others</section><div class="related-posts">No</div>',
            ["Others"],
        ),
        (
            '<article>{}<pre>x <span class="comment"># why</span></pre></article>',
            ["x # why"],
        ),
        ('<article>{}<div id="userComments">{}{}{}</div></article>', []),
    ],
)
def test_selects_main_blocks_by_markup_and_length(page, extra):
    article = make_random_text(random.Random(44), 100)
    assert [
        block.text
        for block in select_main_blocks(split_blocks(page.replace("{}", article)))
    ] == [article, *extra]


def test_preserves_duplicate_articles_and_shared_suffixes(table):
    rng = random.Random(45)
    article = make_random_text(rng, 50)
    suffix = ". ".join(make_random_text(rng, 20) for _ in range(3))
    duplicates = [
        (f"http://a.example/{n}", f"<div>Menu {n}</div><main>{article}</main>", article)
        for n in range(3)
    ]
    texts = [f"{make_random_text(rng, 400)}. {suffix}" for _ in range(4)]
    pages = duplicates + [
        ("http://b.example/", f"<div>{text}</div>", text) for text in texts
    ]
    result_df = extract_main_text(
        table([(n, url, page) for n, (url, page, _) in enumerate(pages)], PAGES_SCHEMA)
    )
    assert [text for _, text in sorted_rows(result_df, "page_id", "text")] == [
        text for *_, text in pages
    ]


def test_tag_paths_distinguish_distant_ancestors():
    (section_block,), (center_block,) = (
        split_blocks(f"<{root_tag}>{'<div>' * 100}x")
        for root_tag in ("section", "center")
    )
    assert section_block.path != center_block.path


@pytest.mark.parametrize("shard_tokens", [1 << 18, 30])
def test_detects_unmarked_boilerplate_by_repetition(table, shard_tokens):
    rng = random.Random(17)
    tagline = "Welcome to the finest site in town. Enjoy!"
    quote = "A sentence that two of the stories quote in full."
    articles = [
        f"{make_random_text(rng, 20)}\n{quote if n < 2 else make_random_text(rng, 9)}"
        for n in range(30)
    ]
    template = "<div>{}</div><div>{}</div><div>Page {}. Everything here belongs to its authors.</div>"
    html_docs = [
        template.format(tagline, article.replace("\n", "<p>"), n)
        for n, article in enumerate(articles)
    ]
    pages = [
        (n, f"https://A.example:80/{n}", html_doc)
        for n, html_doc in enumerate(html_docs)
    ]
    other_host_pages = [
        (30 + n, f"http://b.example/{n}", f"<div>{tagline}</div>") for n in range(5)
    ]
    result_df = extract_main_text(
        table(pages + other_host_pages, PAGES_SCHEMA), shard_tokens=shard_tokens
    )
    expected = [(n, article, 2) for n, article in enumerate(articles)] + [
        (n, tagline, 0) for n in range(30, 35)
    ]
    assert sorted_rows(result_df, "page_id", "text", "repeated_blocks") == expected


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(table, either_plan):
    rng = random.Random(18)
    boilerplate = "If you liked this story, tell all your friends."
    shared_paragraph = "Half of the stories carry this paragraph."
    articles = [
        [make_random_text(rng, 15), *[shared_paragraph][: n % 2]] for n in range(12)
    ]
    pages = [
        (n, "http://a.example/", "<article><p>" + "<p>".join([*article, boilerplate]))
        for n, article in enumerate(articles)
    ]
    actual = sorted_rows(
        extract_main_text(table(pages, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual == [(n, "\n".join(article)) for n, article in enumerate(articles)]


def test_handles_edge_case_rows(table):
    page = (
        "<nav>menu</nav><ul><li><a href=x>link</a></ul><p>text</p><form>sign in</form>"
    )
    rows = [
        *[(1, None, page)] * 2,
        (2, "::", "<div>x " * 30_000),
        (3, "", ""),
        (None, "http://a.example", None),
    ]
    result_df = extract_main_text(
        table([(*row, 1, 2) for row in rows], f"{PAGES_SCHEMA}, text int, host int")
    )
    texts = ["text", "text", "\n".join("x" * 30_000), "", ""]
    assert sorted_rows(result_df, "page_id", "url", "text") == [
        (*row[:2], text) for row, text in zip(rows, texts)
    ]
    assert extract_main_text(table([], PAGES_SCHEMA)).count() == 0


def test_report_returns_article_text(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = sorted_rows(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    actual = sorted_rows(page_texts(spark, medium_dir))
    assert [row[:4] for row in actual] == [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]


def test_removes_unmarked_menu_from_each_section_of_large_host(table, either_plan):
    rng = random.Random(19)
    menus = [make_random_text(rng, 12) for _ in range(6)]
    quote = make_random_text(rng, 12)
    tags = ["div", "div", "section", "center", "pre", "h2"]
    articles = [
        f"{make_random_text(rng, 20)}\n{quote if n < 12 else make_random_text(rng, 9)}"
        for n in range(360)
    ]
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<{tags[n % 6]}>{menus[n % 6]}</{tags[n % 6]}><p>"
            + article.replace("\n", "<p>"),
        )
        for n, article in enumerate(articles)
    ]
    duplicates = [(360 + n, *pages[20][1:]) for n in range(60)]
    other_host_pages = [(420, "http://b.example/", pages[0][2])]
    actual = sorted_rows(
        extract_main_text(table(pages + duplicates + other_host_pages, PAGES_SCHEMA)),
        "page_id",
        "text",
    )
    expected = [*articles, *[articles[20]] * 60, f"{menus[0]}\n{articles[0]}"]
    num_mismatches = sum(
        text != expected_text
        for (_, text), expected_text in zip(actual, expected, strict=True)
    )
    assert num_mismatches == 0
