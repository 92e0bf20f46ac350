"""Tests for main text extraction, using synthetic pages and reader comments."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm import queries
from aulario.llm.main_text import (
    TAG,
    WORD,
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from aulario.llm.markup import ARTICLE, text_blocks, tokenize
from aulario.sources.tables import create_literal_df
from tests.llm.made_up import prose

ONE = prose(1, 60)
TWO = prose(2, 40)
NOISE = prose(3, 8)
MENU = "<ul>" + "<li><a href='/'>Home page</a></li>" * 6 + "</ul>"
BLOCK_TAGS = ["p", "div", "li", "h1"]
FRAGMENTS = [" ", *"< > </ <! <![ <? &# ; p li td br svg main nav x / = '".split()]

PAGES = {
    "marked": (
        f"<title>T</title><script>x='<p>no</p>'</script><header><h1>Site</h1></header><nav>{MENU}"
        f"</nav><div>{NOISE}</div><article><header><h1>Hi</h1></header><div class='share'>{MENU}"
        f"</div><p>{ONE}<aside>{NOISE}</aside><form><input>Sign up</form><p>End.</article>"
        f"<section id='userComments'><article><p>{prose(4, 900)}</article></section><footer>c",
        f"Hi\n{ONE}\nEnd.",
    ),
    "named": (
        f"<div class='page has-sidebar'><div class='post-body'><p>{ONE}</p><ul><li>a<li>b</ul>"
        f"</div><div class='cookie-notice'>{TWO}</div></div>",
        f"{ONE}\na\nb",
    ),
    "unmarked": (
        f"<div>{MENU}</div><div><h1>A fine title</h1><p>{ONE}</p><p>{TWO}</p></div>"
        f"<div>{MENU}</div><div>{NOISE}</div>",
        f"A fine title\n{ONE}\n{TWO}",
    ),
    "inline": (
        "<main><p> Caf&eacute;\n &amp;amp; <b>bo</b>ld&#33; 1 < 2<!-- no --><i hidden>no</i><br>b",
        "Café &amp; bold! 1 < 2\nb",
    ),
    "wrapped": (f"<form>{NOISE}<main><p>{ONE}</main>{NOISE}</form>", ONE),
    "plain": ("just text", "just text"),
    "deep": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    "long": ("<article>" + f"<p>{ONE}" * 3000, "\n".join([ONE] * 3000)),
    "furniture alone": (f"<nav>{MENU}</nav><![unknown]>", ""),
    "comments alone": (f"<div id='comments'><article><p>{ONE}</article></div>", ""),
    "section named like furniture": (
        f"<article><p>{ONE}<section id='related-work'><h2>Related work</h2><p>{NOISE}</section>"
        f"<section class='related-picks'>{MENU}</section><div class='ad-slot'>{TWO}</div>",
        f"{ONE}\nRelated work\n{NOISE}",
    ),
    "phrase named like furniture": (
        "<article><p>The <span class='share-price'>12 euro</span> price<span class='ad'>Buy</span>",
        "The 12 euro price",
    ),
    "unmarked comments": (
        f"<main><p>{NOISE}</p><article><h1>Hi</h1><p>{TWO}</article><div><h3>Readers</h3>"
        f"<p>{ONE}<p>{prose(5, 200)}</div></main>",
        f"Hi\n{TWO}",
    ),
    "headline outside": (
        f"<main><h1>Hi there</h1><article><p>{ONE}</article><div><p>{TWO}</div></main>",
        f"Hi there\n{ONE}",
    ),
    "boxes with content of their own": (
        f"<div class='site-header'><div class='content'><h1>Site</h1></div></div><form><div "
        f"class='story'><h1>Hi</h1><p>{NOISE}</div></form><div class='sidebar'><article>{ONE}",
        f"Hi\n{NOISE}",
    ),
    "teasers": (
        f"<div class='post'><p>{ONE}</div><div class='related-posts'><article>{TWO}</article>",
        ONE,
    ),
}

WRAPPERS = [
    "<article class='post comments-open'>{}</article>",
    "<div class='content-sidebar-wrap'><article>{}</article><div class='sidebar'>{}</div></div>",
    "<div id='main'><div class='widget Blog'><article>{}</article></div></div>",
    "<form id='aspnetForm'><div class='sidebar-left'><article>{}</article></div></form>",
    "<form id='aspnetForm'><div>{}</div></form>",
]
for wrapper in WRAPPERS:
    body = wrapper.format(f"<h1>A fine title</h1><p>{TWO}</p>", ONE)
    PAGES[wrapper] = (
        f"<nav>{MENU}</nav>{body}<footer>{ONE}</footer>",
        f"A fine title\n{TWO}",
    )


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_token_weights(
        label_by_markup(queries.read_table(spark, sample_dir, "pages"))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_unseen_layouts(weights, name):
    page, expected = PAGES[name]
    assert weights.extract(page) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert isinstance(TokenWeights().extract("".join(fragments)), str)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from(BLOCK_TAGS), st.integers(1, 30)), max_size=8))
def test_extracts_highest_scoring_span_without_semantic_markup(weights, blocks):
    page = "".join(
        f"<{tag}>{prose(n, size)}</{tag}>" for n, (tag, size) in enumerate(blocks)
    )
    tokens = tokenize(page)
    scores, _ = weights.scores(tokens)
    sums = {
        (a, b): sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    }
    best = [
        tokens[a:b]
        for (a, b), total in sums.items()
        if total > max(sums.values()) - 1e-9
    ]
    best_texts = ["\n".join(text for _, text in text_blocks(span)) for span in best]
    assert weights.extract(page) in best_texts


def test_css_class_alone_does_not_exclude_text(weights):
    long_text = prose(1, 20_000)
    assert (
        weights.extract(f"<div class='sidebar'><p>{long_text}</p></div>") == long_text
    )


def test_training_labels_determine_main_text(spark):
    page = (
        f"<blockquote>{TWO}</blockquote>"
        + "<div>a line</div>" * 9
        + f"<pre>{ONE}</pre>"
    )
    for label in (ONE, TWO):
        rows = [(page, label), (None, ""), (page, None)]
        fitted = fit_token_weights(
            create_literal_df(spark, rows, "html string, main_text string")
        )
        assert fitted.extract(page) == label
        assert all(
            (fitted.of(feature) < 0) == (TAG in feature) for feature in fitted.counts
        )


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(None, 1), ("", 1), ("<p>a", 1), ("<p>a", 1)]
    pages = create_literal_df(spark, rows, "html string, text int")
    untrained = fit_token_weights(label_by_markup(pages))
    texts = [row.text for row in extract_main_text(pages, untrained).collect()]
    assert sorted(texts) == ["", "", "a", "a"]
    assert extract_main_text(pages.limit(0), untrained).collect() == []


def test_weights_are_fitted_on_all_pages_with_semantic_markup(
    spark, tmp_path, monkeypatch
):
    article_page = f"{MENU}<article><p>{TWO}</p></article><div>{NOISE}</div>"
    rows = [(n, "", "<p>a" if n % 100 else article_page) for n in range(6000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    captured_weights = []

    def extract_spy(df, token_weights):
        captured_weights.append(token_weights)
        return extract_main_text(df, token_weights)

    monkeypatch.setattr(queries, "extract_main_text", extract_spy)
    assert queries.page_texts(spark, str(tmp_path)).count() == 6000
    assert captured_weights[0].counts[ARTICLE, WORD, "p"] == (60 * 40, 60 * 40)
    assert captured_weights == [fit_token_weights(label_by_markup(pages))]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    for row in queries.page_texts(spark, sample_dir).join(pages, "page_id").collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
