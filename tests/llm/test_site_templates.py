"""Tests for main text extraction. All pages defined here, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from alicerce.llm import queries
from alicerce.llm.markup import HtmlOutline
from alicerce.llm.site_templates import extract_main_text, detect_site_templates
from tests.llm import samples
from tests.llm.samples import prose


def pages(spark, rows):
    return samples.table(spark, rows, "url STRING, html STRING").coalesce(3)


def texts(extracted_df) -> dict[str, str]:
    return dict(extracted_df.select("url", "text").collect())


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp; 1 < 2 &x;",
            ["<b> &amp; éé 1 < 2 &x;"],
        ),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p> -->b<STYLE>p{}</style >",
            ["ab"],
        ),
        (
            "<p title='>' class=\"a>b\">a<span hidden>b</span><button>c</button></p>",
            ["a"],
        ),
        ("<b><p>a</b>b</p></i></div><table><tr><td>c<td>d</table>", ["ab", "c", "d"]),
        ("<div style='display: none'><p>a</div><svg/>b<a href='", ["b"]),
    ],
)
def test_extracts_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in HtmlOutline(markup).blocks] == blocks


@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <a> </a> <svg> <!-- < " x &#'.split())
    )
)
def test_parses_arbitrary_tag_soup(tokens):
    assert all(block.text for block in HtmlOutline("".join(tokens)).blocks)


def test_removes_recurring_subtrees_per_host_without_markup_hints(cluster_like):
    def make_page(n: int) -> str:
        repeated_line = "<p>A refrain.</p>" * (n % 3 == 0)
        article = f"<h1>Title {n}</h1><p>{prose(n, 40)}</p>{repeated_line}<div><p>Pass it on!</p></div>"
        return f"<div>Welcome</div><div class=a>{article}</div><div class=b>Changing {n}</div>"

    rows = [(f"http://big.example/{n}", make_page(n)) for n in range(12)]
    rows += [(f"http://big.example/copy{n}", make_page(1)) for n in range(30)]
    rows += [(f"http://small.example/{n}", make_page(n)) for n in (1, 2)]
    text_by_url = texts(extract_main_text(pages(cluster_like, rows), use_markup=False))
    for n in range(12):
        repeated_line = "\nA refrain." * (n % 3 == 0)
        assert (
            text_by_url[f"http://big.example/{n}"]
            == f"Title {n}\n{prose(n, 40)}{repeated_line}"
        )
    assert (
        text_by_url["http://big.example/copy7"] == text_by_url["http://big.example/1"]
    )
    full_text = f"Welcome\nTitle 1\n{prose(1, 40)}\nPass it on!\nChanging 1"
    assert text_by_url["http://small.example/1"] == full_text


def test_removes_boilerplate_of_minority_layouts_and_languages_within_host(
    cluster_like,
):
    rows, expected = [], {}
    for n, variant in enumerate(["de", "en", "fr"] * 6 + ["pt"]):
        lines = [f"Title {n}", prose(n, 40), *["A refrain."] * (n < 15)]
        article = "".join(f"<p>{line}</p>" for line in lines)
        # The only "pt" page reuses the "de" block, which is not boilerplate for its own layout.
        article += f"<div>Pass it on, {variant.replace('pt', 'de')}!</div><div>On every page</div>"
        for url, markup in {
            f"s://layouts/{n}": f"<div class={variant}><article>{article}</article></div>",
            f"s://declared/{n}": f"<html lang='{variant}'><article>{article}</article>",
            f"s://paths/{variant}/{n}": f"<article>{article}</article>",
        }.items():
            rows.append((url, markup))
            expected[url] = "\n".join(lines + ["Pass it on, de!"] * (variant == "pt"))
        rows.append(
            (
                f"s://bare/{n}",
                f"<div class={variant}>Hello, {variant}</div><p>{lines[1]}",
            )
        )
        expected[f"s://bare/{n}"] = "Hello, pt\n" * (variant == "pt") + lines[1]
    extracted_df = extract_main_text(
        samples.with_clashing_columns(pages(cluster_like, rows))
    )
    assert texts(extracted_df) == expected
    samples.assert_clashing_columns_survive(extracted_df)


def test_markup_hints_clean_standalone_pages_and_edge_case_rows_are_handled(spark):
    boilerplate_page = """<form class="has-sidebar"><header><h1>Site</h1></header><nav>Home</nav>
        <div id="cookieNotice">Accept</div><main><article><header><h1>Title</h1></header>
        <p><a href=x>A linked line</a><div class="ad-slot">Buy</div><form>Name</form><p>End</p>
        <section id=comments><article><p>First!</p></article></section></article></main>
        <aside>More</aside><div>Stray</div><footer>Legal</footer></form>"""
    sections = "<section><h2>Story</h2><p>The longer part.</section><section>The rest.</section>"
    comments = "<div><p>Agreed.</p></div>" * 9
    rows = [
        ("s://a/furnished", boilerplate_page),
        ("s://a/bare", "<div><a>Home</a> | <a>News</a></div><p>Just text.</p>"),
        (
            "s://a/cells",
            f"<table><tr><td>Side<td><h1>Title</h1><p>One.<p>Two.<tr><td>{comments}",
        ),
        (
            "s://a/teaser",
            "<main><h1>Title</h1><article>Text</article><div>Side</div></main>",
        ),
        (
            "s://a/titled",
            f"<title>Story - A</title><h1>A</h1><div>{sections}</div><div>Side</div>",
        ),
        ("s://b/deep", "<div>x" * 50_000),
        *[
            ("s://c/null", None),
            ("s://c/empty", ""),
            (None, "<p>No url"),
            (None, "<p>No url"),
        ],
    ]
    extracted_df = extract_main_text(samples.with_clashing_columns(pages(spark, rows)))
    assert texts(extracted_df) == {
        "s://a/furnished": "Title\nA linked line\nEnd",
        "s://a/bare": "Just text.",
        "s://a/cells": "Title\nOne.\nTwo.",
        "s://a/teaser": "Title\nText",
        "s://a/titled": "Story\nThe longer part.\nThe rest.",
        "s://b/deep": "\n".join("x" * 50_000),
        **{"s://c/null": "", "s://c/empty": "", None: "No url"},
    }
    assert extracted_df.count() == len(rows)
    samples.assert_clashing_columns_survive(extracted_df)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_articles_and_templates_suffice_on_large_hosts(
    spark, medium_dir
):
    def extract_article_text(markup: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages_df = queries.read_corpus_table(spark, medium_dir, "pages")
    expected = {
        page.url: extract_article_text(page.html) for page in pages_df.collect()
    }
    result_df = queries.page_texts(spark, medium_dir)
    assert texts(result_df) == expected
    assert all(row.n_chars == len(row.text) for row in result_df.collect())

    templates_df = detect_site_templates(pages_df)
    hosts = {row.host for row in templates_df.collect()}
    template_only_texts = texts(
        extract_main_text(pages_df, templates_df, use_markup=False)
    )
    covered_urls = [url for url in expected if url.split("/")[2] in hosts]
    assert len(covered_urls) > len(expected) / 2
    assert [template_only_texts[url] for url in covered_urls] == [
        expected[url] for url in covered_urls
    ]
