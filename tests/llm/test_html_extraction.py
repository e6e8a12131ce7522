"""Test main text extraction on synthetic HTML pages."""

import html
import re

import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import queries
from subscriber_mart.llm.html_examples import generate_labelled_blocks
from subscriber_mart.llm.html_extraction import (
    default_tree,
    fit_tree,
    extract_main_text,
    extract_page_blocks,
    with_main_text,
)
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    with_ids,
    create_df_with_extra_columns,
)
from tests.support import rows

PAGES_SCHEMA = "page_id long, html string"
FIRST, SECOND, CHATTER = (TextGenerator(seed).words(45) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p><p>The end.</p>"
)
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>All rights reserved</footer>""",
    "class names": f"""<div class="cookie-banner"><p>{CHATTER}</p></div><div class="has-sidebar">
        <div class="entry">{ARTICLE_HTML}<div class="ad">Buy now</div></div>
        <div class="userComments"><p>{CHATTER}</p></div></div><form><p>Sign up</p></form>""",
    "bare divisions": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2024</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>© 2024</td></tr></table>",
    "hidden parts": f"""<title>Tab</title><style>p {{}}</style><script>x = "</p>"</script>
        <!-- a remark -->
        <article>{ARTICLE_HTML}<p hidden>{CHATTER}</p><noscript>Turn scripts on</noscript></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_main_text(LAYOUTS[layout], default_tree())
        == f"A title {FIRST} More {SECOND} The end."
    )


def test_decodes_entities_and_preserves_words_across_inline_tags():
    page = "<article><p>Fish&nbsp;&amp; c<b>hi</b>ps\n\t&#8364;5<br>&lt;b&gt;<p>Open"
    assert extract_main_text(page, default_tree()) == "Fish & chips €5 <b> Open"


def test_default_tree_is_accurate_on_held_out_pages():
    blocks = generate_labelled_blocks(90, seed=1)
    assert sum(
        default_tree().decide(features) == label for features, label in blocks
    ) > 0.98 * len(blocks)


def test_extracts_non_null_text_from_edge_case_pages(spark):
    nested_page = "<div>" * 5_000 + f"<p>{FIRST}"
    long_page = f"<article>{f'<p>{FIRST}</p>' * 2_000}"
    pages = [
        None,
        "",
        "</p><![x]><",
        f"<nav>&#{'9' * 5_000};</nav>",
        nested_page,
        long_page,
    ]
    pages_df = create_df_with_extra_columns(
        spark, PAGES_SCHEMA, [*with_ids(pages), (4, nested_page), (None, nested_page)]
    )
    extracted_df = with_main_text(pages_df.withColumn("text", F.lit(0)))
    assert rows(extracted_df, "page_id", "text") == [
        (None, FIRST),
        *with_ids(["", "", "<", ""]),
        *[(4, FIRST)] * 2,
        (5, " ".join([FIRST] * 2_000)),
    ]
    assert_extra_columns_preserved(extracted_df)
    assert (
        with_main_text(create_df_with_extra_columns(spark, PAGES_SCHEMA, [])).collect()
        == []
    )


def test_fit_tree_learns_from_labelled_blocks(spark):
    blocks_df = extract_page_blocks(
        create_df_with_extra_columns(spark, PAGES_SCHEMA, with_ids(LAYOUTS.values()))
    )
    tree = fit_tree(blocks_df.withColumn("is_main", F.col("link_density") > 0.5))
    assert extract_main_text(LAYOUTS["table"], tree) == "Home About us"
    assert (
        extract_main_text(
            ARTICLE_HTML,
            fit_tree(blocks_df.withColumn("is_main", F.lit(True)).limit(0)),
        )
        == ""
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_lake):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = rows(
        queries.read_corpus_table(spark, sample_lake, "pages"), "page_id", "html"
    )
    actual = rows(
        queries.html_extraction(spark, sample_lake), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in pages
    ]
