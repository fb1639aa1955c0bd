"""Tests for CRF inference against brute-force enumeration, and article extraction on unseen layouts."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratewright.llm.extraction import MainTextExtractor, label_by_markup, list_blocks
from ratewright.llm.kernels.blocks import split_blocks
from ratewright.llm.kernels.crf import ChainCrf
from ratewright.llm.tables import read_table
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import preserves_conflicting_columns, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
# The story, comment and page layouts are synthetic test data.
STORY = "The river rose for three days, and the town moved its market up the hill until it fell."
COMMENT = "I was there that week, and I can say that the water came a good deal higher than that."
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
LAYOUTS = {
    f"""<header><h1>Site</h1>{LINKS}</header><div id=cookieNotice><p>We use cookies.</div><main>
    <article><header><h1>Flood</h1></header><p>{STORY}<div class="ad-slot">Buy boots now.</div>
    <ul><li>Sand<li>Bags</ul><table><tr><td>3<td>days</table><form><button>Send</button></form>
    <section class=comments><article><p>{COMMENT}</article></section></article>
    <aside><p>{COMMENT}</aside></main>
    <footer>Imprint</footer>""": f"Flood {STORY} Sand Bags 3 days",
    f"""<body class=nav-open><div class="page has-sidebar"><div class=menu>{LINKS}</div>
    <div class=post-body><h2>Flood</h2><div>{STORY}</div></div><div class=sidebar>{COMMENT}</div>
    <div id=comments><p>{COMMENT}</div></div>""": f"Flood {STORY}",
    f"""<div>{LINKS}</div><div><h1>Flood</h1><p>{STORY}<p>{STORY}</div>
    <div>&copy; Site</div>""": f"Flood {STORY} {STORY}",
    f"<p>{STORY}</p>": STORY,
    STORY: STORY,
    f"<form><nav>{LINKS}</nav><article><p>{STORY}<aside>{COMMENT}</aside></article></form>": STORY,
    f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def extractor(spark, medium_dir):
    pages = read_table(spark, medium_dir, "pages")
    return MainTextExtractor.fit(label_by_markup(pages.filter("page_id % 2 = 0")))


def test_viterbi_and_expectations_match_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    bounds = np.array([0, 1, 8, 10, 14])
    best_paths = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    for emissions in np.split(features @ crf.weights, bounds[1:-1]):
        paths = np.array(list(product([0, 1], repeat=len(emissions))))
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_paths.append(paths[potentials.argmax()].tolist())
        marginals.extend(potentials @ paths / potentials.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            potentials[:, None] / potentials.sum(),
        )
    assert crf.decode(features, bounds) == best_paths
    for actual, expected in zip(
        crf.expectations(features, bounds), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> c<br>d\n&nbsp;&amp;lt; &#233;<p>e", ["ab c d &lt; é", "e"]),
        (
            "<title>x</title><script>'<p>x'</script><!-- x -->a<p hidden>x<p>b",
            ["a", "b"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        ("a<![odd]>b &#" + "9" * 5000 + ";", ["ab �"]),
        (
            "<P Title='>'>1 < 2<BR/>3<svg/><script src='x'/><a href=/>4</P>",
            ["1 < 2 34"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        *(
            ("a" + start * 100_000, ["a"])
            for start in ("<a ", "<!--", '<a b="', "<style ")
        ),
    ],
    ids=lambda value: value[:12] if isinstance(value, str) else "",
)
def test_splits_html_into_leaf_blocks(page, expected):
    assert [block.text for block in split_blocks(page)] == expected


def test_extracts_exact_article_text_from_held_out_pages(spark, medium_dir, extractor):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        expected += [(page["page_id"], " ".join(words))] * (page["page_id"] % 2)
    held_out_df = read_table(spark, medium_dir, "pages").filter("page_id % 2 = 1")
    assert collect_sorted(extractor.extract(held_out_df), "page_id", "text") == sorted(
        expected
    )


@pytest.mark.parametrize("trained", [True, False])
def test_extracts_main_text_from_unseen_layouts(spark, extractor, trained):
    pages = with_conflicting_columns(
        make_df(spark, list(enumerate(LAYOUTS)), PAGES_SCHEMA)
    )
    model = (
        extractor if trained else MainTextExtractor.fit(label_by_markup(pages.limit(0)))
    )
    extracted_df = model.extract(pages)
    assert collect_sorted(extracted_df, "page_id", "text") == list(
        enumerate(LAYOUTS.values())
    )
    assert preserves_conflicting_columns(extracted_df)


def test_manual_labels_override_prior(spark):
    rows = [
        (n, f"<p>Story {n}.</p><blockquote>Quote {n}.</blockquote>") for n in range(60)
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA)
    labels_expr = "transform(blocks, block -> startswith(block, 'Story')) AS labels"
    model = MainTextExtractor.fit(
        list_blocks(pages).selectExpr("html", labels_expr), max_pages=40
    )
    expected = [(n, f"Story {n}.") for n in range(60)]
    assert collect_sorted(model.extract(pages), "page_id", "text") == expected
