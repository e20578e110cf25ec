"""Tests for HTML main text extraction. All pages, notices and comments are synthetic."""

import time
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm.crf import LinearChainCRF, training_objective
from shipmeter.llm.html_blocks import parse_leaf_blocks
from shipmeter.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    labelled_sequence,
    main_text,
)
from shipmeter.llm.html_layouts import generate_training_pages
from tests.llm import texts

FIRST_PARAGRAPH = "The river rose for three days, and the town moved its market up the hill to wait it out."
SECOND_PARAGRAPH = "By Sunday the stalls were back, muddier than before but selling fish & chips again."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH.replace('&', '&amp;')}</p>"
EXPECTED = f"High water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
COMMENT = (
    "<p>"
    + "I was there and it was far worse than this report makes it sound. " * 8
    + "</p>"
)

LAYOUTS = {
    "sectioning tags": f"<header><h1>The Paper</h1></header><nav>{LINKS}</nav><main>"
    f"<article>{ARTICLE}</article>"
    f'<section id="comments"><article>{COMMENT}</article></section></main>'
    f"<aside>{COMMENT}</aside><footer>&copy; The Paper</footer>",
    "class names": f'<div class="page has-sidebar"><div class="cookie-bar">{FIRST_PARAGRAPH}</div>'
    f'<div id="topNav">{LINKS}</div>'
    f'<div class="post-body">{ARTICLE}</div><div class="sidebar">{COMMENT}</div>'
    f'<div class="comment"><div class="content">{COMMENT}</div></div></div>',
    "no hints": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>&copy; The Paper. {LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>All rights reserved.</table>",
    "form around the page": f"<form><nav>{LINKS}</nav><article>{ARTICLE}</article></form>",
    "furniture inside": f"<article><header><h1>High water</h1></header><p>{FIRST_PARAGRAPH}</p>"
    f'<div class="ad">{FIRST_PARAGRAPH}</div><script>let tag = "</p>";</script><p>{SECOND_PARAGRAPH}</p>'
    f'<form><p>Tell us more.</p></form><div class="comments">{COMMENT}</div></article>',
    "fragment": ARTICLE,
    "wrapper named after the sidebar": '<div>Free delivery</div><div class="sidebar-layout">'
    f"<div>{ARTICLE}</div></div>",
    "wrapper of article and sidebar": '<div>Free delivery</div><div class="right-sidebar-view">'
    f'<div>{ARTICLE}</div><div class="sidebar">{FIRST_PARAGRAPH}</div></div>',
    "comments under a doubtful name": f'<article>{ARTICLE}<section id="discussion">'
    f'<h2>Discussion</h2><div class="comment">{COMMENT}</div></section></article>',
    "plain comments inside": f'<article>{ARTICLE}<section id="comments"><h2>Comments</h2>'
    f"{COMMENT}</section></article>",
    "discussion outside": f'<article>{ARTICLE}</article><section id="discussion">{COMMENT}',
    "custom elements": f"<site-nav>{LINKS}</site-nav><news-story>{ARTICLE}</news-story>"
    f"<app-sidebar>{COMMENT}</app-sidebar>",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, html string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(make_pages_df(spark, []))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(model, layout):
    assert main_text(LAYOUTS[layout], model) == EXPECTED


@pytest.mark.parametrize(
    "name", ["discussion", "related-work", "social-impact", "cookie-recipes"]
)
@pytest.mark.parametrize(
    "markup",
    [
        '<section id="{}"><h2>Later</h2><p>{}</section>',
        '<section id="{}"><p>Later<p>{}</section>',
        '<h2 id="{}">Later</h2><p>{}',
    ],
)
def test_keeps_article_sections_with_boilerplate_like_ids(model, markup, name):
    page = f"<nav>{LINKS}</nav><article>{ARTICLE}{markup.format(name, FIRST_PARAGRAPH)}</article>"
    assert main_text(page, model) == f"{EXPECTED}\nLater\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<math><mn>3</mn><mi>p</mi></math> per <x-unit>metre</x-unit>",
            "3p per metre",
        ),
        ('high <span class="ad">Buy <span>our</span> sandbags now!</span>', "high"),
        ('<span class="search-term">high</span>er', "higher"),
        (f"&#{'0' * 5000}65;", "A"),
    ],
    ids=["unknown tags", "advert", "marked word", "padded reference"],
)
def test_inline_markup_does_not_split_paragraph(model, markup, text):
    page = f"<article>{ARTICLE}<p>The cost was {markup} for the wall.</p></article>"
    assert main_text(page, model) == f"{EXPECTED}\nThe cost was {text} for the wall."


def test_deep_nesting_preserves_output_and_runs_in_linear_time(model):
    def time_extraction(depth):
        start_time = time.process_time()
        assert (
            main_text("<div>" * depth + LAYOUTS["sectioning tags"], model) == EXPECTED
        )
        nested_text = main_text(
            "<article>" + f"<div><p>{FIRST_PARAGRAPH}</p>" * depth, model
        )
        assert nested_text == "\n".join([FIRST_PARAGRAPH] * depth)
        return time.process_time() - start_time

    assert time_extraction(20_000) < 30 * time_extraction(2000)


def test_class_and_id_names_do_not_determine_training_labels():
    labelled = (
        pair
        for page in generate_training_pages()
        for pair in zip(*labelled_sequence(page))
    )
    assert {label for features, label in labelled if "word=discussion" in features} == {
        0,
        1,
    }
    assert labelled_sequence(
        f'<article>{ARTICLE}<div class="related">{FIRST_PARAGRAPH}'
    ) == ([], [])


def test_loss_and_gradient_match_brute_force():
    sequences = [([["a"], ["a", "b"], []], [0, 1, 1]), ([["b"]], [0]), ([], [])]
    objective = training_objective(sequences, {"a": 0, "b": 1}, 2, 0.3)

    def reference_loss(params):
        weights = dict(zip("ab", params.reshape(4, 2)))
        transitions = params.reshape(4, 2)[2:]

        def score(items, path):
            emission = sum(
                weights[name][label]
                for item, label in zip(items, path)
                for name in item
            )
            return emission + sum(transitions[pair] for pair in pairwise(path))

        def neg_log_likelihood(items, labels):
            paths = product(range(2), repeat=len(items))
            return np.log(sum(np.exp(score(items, path)) for path in paths)) - score(
                items, labels
            )

        return (
            sum(neg_log_likelihood(*sequence) for sequence in sequences)
            + 0.15 * params @ params
        )

    point = np.random.default_rng(1).normal(size=8)
    loss, gradient = objective(point)
    numeric_grad = [
        (reference_loss(point + d) - reference_loss(point - d)) / 2e-6
        for d in 1e-6 * np.eye(8)
    ]
    assert (loss, *gradient) == pytest.approx(
        (reference_loss(point), *numeric_grad), abs=1e-6
    )


def test_blocks_with_tied_scores_are_excluded():
    zero_weight_crf = LinearChainCRF({"bias": 0}, np.zeros((1, 2)), np.zeros((2, 2)))
    assert main_text(ARTICLE, zero_weight_crf) == ""


def test_block_accuracy_on_held_out_pages(model):
    held_out = list(
        map(
            labelled_sequence,
            generate_training_pages(900)[len(generate_training_pages()) :],
        )
    )
    correct = [
        a == b
        for items, labels in held_out
        for a, b in zip(model.decode(items), labels)
    ]
    assert np.mean(correct) > 0.98


def test_learns_from_manually_labelled_pages(spark):
    def make_page(page_id):
        address = f'<address data-main="false">{page_id} {FIRST_PARAGRAPH}</address>'
        return f"<div data-main>{ARTICLE}{address}<p>{FIRST_PARAGRAPH}"

    trained_model = fit_extractor(
        make_pages_df(spark, [(i, make_page(i)) for i in range(60)])
    )
    assert (
        main_text(make_page(99).replace("data-main", "title"), trained_model)
        == f"{EXPECTED}\n{FIRST_PARAGRAPH}"
    )


def test_block_parsing_follows_html_rules():
    html = (
        "<title>no</title><style>p{}</style><p>a <b>b</b>c&nbsp;&#233;\n d<br>e<!-- no --><li>f"
        "<span hidden>no</span>g<![odd]></i><div style='display: none'><p>no</div>h &#"
        + "9" * 5000
    )
    assert [block.text for block in parse_leaf_blocks(html)] == [
        "a bc é d e",
        "fg",
        "h \N{REPLACEMENT CHARACTER}",
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#![]='\" -x", "p", "div", "a href", "h1", "svg", "td", "li"]
        )
    )
)
def test_arbitrary_markup_does_not_raise(model, tokens):
    assert isinstance(main_text("".join(tokens), model), str)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        crf = LinearChainCRF({str(i): i for i in range(5)}, emissions, transitions)
        path_scores = {
            path: emissions[range(5), path].sum()
            + sum(transitions[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        assert tuple(crf.decode([[str(i), "unknown"] for i in range(5)])) == max(
            path_scores, key=path_scores.get
        )


def test_handles_edge_case_pages_and_column_name_collisions(spark, model):
    long_page = "<div>" * 100 + "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        *[(None, ARTICLE)] * 2,
        (4, long_page),
    ]
    result = extract_main_text(
        texts.with_clashing_columns(make_pages_df(spark, rows), "text"), model
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(None, EXPECTED)] * 2,
        (4, "\n".join([FIRST_PARAGRAPH] * 5000)),
    ]
    assert texts.collect_row_counts(result, "page_id", "text", "n_chars") == Counter(
        (page_id, text, len(text)) for page_id, text in expected
    )
    texts.assert_carries_columns(result)
    assert (
        extract_main_text(make_pages_df(spark, []), model).select("text").collect()
        == []
    )
