import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bindledger.llm import lstm
from bindledger.llm.html_blocks import join_blocks, split_blocks
from bindledger.llm.html_extraction import Training, extract_main_text, train_labeller
from bindledger.llm.queries import page_texts
from tests.llm.page_layouts import BODY, LAYOUTS, ARTICLE_TEXTS
from tests.llm.support import frame, get_physical_plan, with_conflicting_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, html string, text string"


@cache
def trained(spark, sample_data, seed):
    return train_labeller(
        spark.read.parquet(f"{sample_data}/sf0.001/pages.parquet"), Training(seed=seed)
    )


@pytest.fixture
def labeller(spark, sample_data):
    return trained(spark, sample_data, Training().seed)


def reference_article_text(page):
    parts = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                for part in parts
            ),
        )
    )


def test_extracts_articles_from_mostly_unseen_sample_pages(spark, sample_data):
    pages = spark.read.parquet(f"{sample_data}/sf0.1/pages.parquet").collect()
    expected = [
        (page.page_id, page.url, text := reference_article_text(page.html), len(text))
        for page in pages
    ]
    assert len(pages) > 10 * Training().sample_pages
    assert to_multiset(page_texts(spark, f"{sample_data}/sf0.1")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("seed", [Training().seed, 1, 2])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts_and_language(spark, sample_data, layout, seed):
    page = f"<html><body>{LAYOUTS[layout]}</body></html>"
    assert trained(spark, sample_data, seed).main_texts([page]) == [
        "\n\n".join(ARTICLE_TEXTS)
    ]


def test_join_blocks_preserves_spacing_around_inline_blocks():
    blocks = split_blocks(
        "<p>un<b hidden>x</b>cut <span class=ad>y<p><i class=ad>z</i> next"
    )
    assert [block.text for block in blocks] == ["un", "x", "cut", "y", "z", "next"]
    assert join_blocks(blocks, [True] * 6) == "unxcut y\n\nz next"
    assert (
        join_blocks(blocks, [not block.is_inline for block in blocks])
        == "uncut\n\nnext"
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b><svg><path/></svg>c<br>d\n\te</p><P>f", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy 1 < 2",
            ["<p> &amp; éA © 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><!--"</SCRIPT >a<!-- <p>b -->c<style>p{}</style>',
            ["ac"],
        ),
        ("<div title='a>b' class=\"c>\">x</div></span></div>y", ["x", "y"]),
        ("<p>cut <a href=", ["cut"]),
        ("<p>a<script>never closed", ["a"]),
        ("<p>a&#" + "9" * 5000 + ";", ["a\ufffd"]),
    ],
    ids=range(7),
)
def test_split_blocks_returns_expected_texts(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&;!-", "<p>", "</p>", "<td>", "<a href>", "<script", "<!--"]
        )
    ).map("".join)
)
def test_malformed_html_yields_trimmed_non_empty_blocks(page):
    assert all(block.text == block.text.strip() != "" for block in split_blocks(page))


def test_handles_empty_duplicate_long_and_deeply_nested_pages(spark, labeller):
    long_page = f"<article>{f'<p>{ARTICLE_TEXTS[1]}' * 5000}</article>"
    nested_page = "<div>" * 20_000 + f"<article>{BODY}"
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>x</script>"),
        (None, long_page),
        (5, nested_page),
        (5, nested_page),
    ]
    pages = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))
    extracted = extract_main_text(pages, labeller)
    texts = [
        "",
        "",
        "",
        "\n\n".join([ARTICLE_TEXTS[1]] * 5000),
        *["\n\n".join(ARTICLE_TEXTS)] * 2,
    ]
    assert to_multiset(extracted.select("page_id", "text")) == to_multiset(
        (row[0], text) for row, text in zip(rows, texts)
    )
    assert extracted.columns == pages.columns and "Exchange" not in get_physical_plan(
        extracted
    )


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages, train_labeller(pages, Training(layouts=5, steps=2))
        ).collect()
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(4, 3, rng).items()
    }
    features = rng.normal(size=(9, 4))
    lengths = np.array([2, 6, 1])
    labels = rng.integers(2, size=9)

    def compute_loss(name, delta):
        log_odds = lstm.predict_log_odds(
            weights | {name: weights[name] + delta}, features, lengths
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


def test_lstm_context_is_bidirectional_and_does_not_cross_pages():
    rng = np.random.default_rng(1)
    weights = lstm.init_weights(4, 8, rng)
    features = rng.normal(size=(8, 4))
    lengths = np.array([3, 0, 5])
    for row in (3, 7):
        changed = lstm.predict_log_odds(
            weights, features + np.eye(8)[:, [row]], lengths
        ) != lstm.predict_log_odds(weights, features, lengths)
        assert changed.tolist() == [False] * 3 + [True] * 5
