"""Tests for exact article extraction from HTML. All sites, pages and comments are synthetic test data."""

import html
import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from comeback.llm import queries, tables
from comeback.llm.extraction import (
    REPEAT_TOKENS,
    count_covering_pages,
    extract_articles,
    extract_host_articles,
)
from comeback.llm.html_blocks import Page
from comeback.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    prose,
    with_conflicting_columns,
)

NOTICE = "This site stores small files on your device so that it can remember you"
ADVERT = "Buy two tins of soup today and get a third one for nothing at all"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)

LAYOUTS = {
    "semantic": """<header><h1>The Daily Site</h1></header><nav><ul>{menu}</ul></nav>
        <div class="cookieNotice">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{comment}</div>{rest}</article>
        <section id="comments"><article><p>{comment}</p></article><form>Your name</form></section></main>
        <aside>{advert}</aside><footer>{notice}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="header">The Daily Site</div><div class="post">
        <div class="post-header"><h1>{title}</h1></div>{first}{rest}</div><div class="comment">{comment}</div>
        <div class="sidebar">{advert}</div></div></form>""",
    "nameless": """<div><div class="a"><ul>{menu}</ul>{notice}</div><div class="b"><h1>{title}</h1>{first}
        <div class="c">{advert}</div>{rest}<p>{notice}</p></div>
        <div class="d"><div><p>{comment}</p></div></div></div>""",
    "table": """<table><tr><td>{notice} {advert} {notice} {advert}
        <td><h2>{title}</h2>{first}{rest}<td>{comment}</table>""",
    "unnamed comments": """<article class="tag-social"><h1>{title}</h1>{first}{rest}</article>
        <article><p>{comment} {comment}<p>{comment} {comment}</article>""",
    "title apart": "<div><p>{notice}</div><div><h2>{title}</h2><div>{first}{rest}</div></div>",
    "flat": "<p>{notice}</p><h1>{title}</h1>{first}{rest}<p>{advert}</p>",
}


def render_page(layout, blocks, comment="A reader had this to say"):
    title, first, *rest = blocks
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{first}</p>",
        rest="".join(f"<p>{block}" for block in rest),
        comment=comment,
        menu=MENU,
        notice=NOTICE,
        advert=ADVERT,
    )
    return f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"


def extract_texts(*pages):
    return [
        text
        for text, _ in extract_host_articles(
            [Page(page) for page in pages], REPEAT_TOKENS
        )
    ]


def generate_articles(count):
    rng = random.Random(14)
    return [
        [prose(rng, num_words) for num_words in (5, 40, 2, 30)] for _ in range(count)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_site_template(layout):
    rng = random.Random(15)
    articles = generate_articles(8)
    assert extract_texts(
        *[render_page(layout, blocks, prose(rng, 25)) for blocks in articles]
    ) == list(map("\n".join, articles))


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_single_page_host_using_markup_only(layout):
    (blocks,) = generate_articles(1)
    assert extract_texts(render_page(layout, blocks)) == ["\n".join(blocks)]


@pytest.mark.parametrize("layout", ["semantic", "nameless"])
def test_duplicates_and_shared_passages_are_not_boilerplate(layout):
    articles = generate_articles(8)
    articles += [
        articles[0],
        articles[0],
        [*articles[1][:3], replace_random_words(random.Random(16), articles[1][3], 1)],
    ]
    for blocks in articles[2:5]:
        blocks.append("Three of the articles end with this very same long quotation")
    assert extract_texts(*[render_page(layout, blocks) for blocks in articles]) == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<P>a &amp;lt; b&#x1F642;&nbsp;\n c<b>d</B>e<br>f", "a &lt; b🙂 cde\nf"),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style><p title="a>b">1 < 2</p>',
            "1 < 2",
        ),
        (
            '<p hidden>no</p><p style="display: none">no</p></div></p>yes<button>no</button><a href=',
            "yes",
        ),
        ("<article></article><footer>no</footer>", ""),
        ("&#" + "9" * 5_000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "not text",
        "hidden and broken",
        "no article",
        "overlong reference",
        "deep",
    ],
)
def test_handles_malformed_and_edge_case_markup(source, text):
    assert extract_texts(source) == [text]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 5)
)
def test_covering_page_counts_match_brute_force(pages, length):
    def count_pages_with(ngram):
        return sum(
            any(page[i : i + length] == ngram for i in range(len(page)))
            for page in pages
        )

    expected = [
        max(
            [
                1,
                *[
                    count_pages_with(page[i : i + length])
                    for i in range(len(page) - length + 1)
                    if i <= position < i + length
                ],
            ]
        )
        for page in pages
        for position in range(len(page))
    ]
    page_ids = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    assert (
        count_covering_pages(
            np.array(sum(pages, []), np.uint64), page_ids, page_ids, length
        ).tolist()
        == expected
    )


def test_handles_edge_case_rows_and_sharded_host(spark):
    articles = generate_articles(60)
    long_text = prose(random.Random(17), 200_000)
    cases = [
        *[
            (
                index,
                f"https://{'WWW.' * (index % 2)}site.example/{index}",
                render_page("nameless", blocks),
                "\n".join(blocks),
            )
            for index, blocks in enumerate(articles)
        ],
        *[(100, None, "<p>no address", "no address")] * 2,
        (None, "not a url", None, ""),
        (101, "http://other.example:80", "", ""),
        (102, "http://long.example", f"<p>{long_text}", long_text),
    ]
    pages_df = create_small_dataframe(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    actual = extract_articles(
        with_conflicting_columns(pages_df, "text", "host", "shard"), shard_bytes=30_000
    ).collect()
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted((row[:4] for row in actual), key=repr) == sorted(expected, key=repr)
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_result_is_independent_of_shard_size(spark):
    rng = random.Random(19)
    articles = generate_articles(40)
    banner = '<div class="e">The garden section is closed for the winter and will open again in spring</div>'
    pages = [render_page("nameless", blocks) for blocks in articles]
    pages[:3] = [
        page.replace('<div class="c">', banner + '<div class="c">')
        for page in pages[:3]
    ]
    # Duplicates land in different shards and have different boilerplate, but still count as one page.
    pages += [f"{pages[5]}<aside>{prose(rng, 12)}</aside>" for _ in range(20)]
    rows = [
        (index, f"https://site.example/{index}", page)
        for index, page in enumerate(pages)
    ]
    rows += [
        (60 + index, "https://bare.example", page)
        for index, page in enumerate([None, "<br>" * 900, "few"])
    ]
    rows += [(63 + index, "https://copies.example", pages[0]) for index in range(4)]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    unsharded, *sharded = (
        sorted(extract_articles(pages_df, shard_bytes=size).collect())
        for size in (2**30, 500, 12_000)
    )
    assert [row.text for row in unsharded[:60]] == list(
        map("\n".join, articles + [articles[5]] * 20)
    )
    assert sharded == [unsharded, unsharded]


def test_batched_host_counting_matches_unsharded_result_and_leaves_no_shuffle_files(
    spark,
):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    rng, rows, expected = random.Random(20), [], []
    for index, layout in enumerate(LAYOUTS):
        pages = [
            render_page(layout, blocks) for blocks in generate_articles(1 + 2 * index)
        ]
        pages += [
            f"{pages[0]}<aside>{prose(rng, 12)}</aside>" for _ in range(3 * index)
        ]
        rows += [
            (len(rows) + offset, f"https://site{index}.example", page)
            for offset, page in enumerate(pages)
        ]
        expected += extract_host_articles([Page(page) for page in pages], REPEAT_TOKENS)
    files_before = list_shuffle_files()
    result_df = extract_articles(
        create_small_dataframe(spark, rows, "page_id long, url string, html string"),
        shard_bytes=3_000,
    )
    assert list_shuffle_files() <= files_before
    assert [
        (row.text, row.n_template_blocks) for row in sorted(result_df.collect())
    ] == expected


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    actual = collect_by_id(queries.html_extraction(spark, medium_dir), "page_id")
    for row in tables.read(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert actual[row.page_id].text == "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
