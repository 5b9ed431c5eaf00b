"""Tests for HTML block parsing, LSTM gradients and main text extraction on held-out pages."""

import numpy as np
import pytest

from heritally.llm import lstm
from heritally.llm.files import load_arrays, save_arrays
from heritally.llm.html_blocks import extract_leaf_blocks
from heritally.llm.html_extraction import extract_main_text, train_block_labeller
from heritally.llm.page_layouts import SyntheticPageGenerator
from heritally.llm.queries import read_table
from tests.llm.corpora import (
    collect_and_assert_preserved,
    prose,
    with_colliding_columns,
)
from tests.support import make_df

PAGE_SCHEMA = "page_id long, url string, html string, wanted string"

TITLE, SUBHEAD = prose(1, 6), prose(2, 3)
ONE, TWO, THREE, REMARK, TEASER = (prose(seed, 45) + "." for seed in range(3, 8))
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(20 + n, 2)}</a></li>' for n in range(5))
    + "</ul>"
)
BODY = f"<h1>{TITLE}</h1><p>{ONE}</p><h2>{SUBHEAD}</h2><p>{TWO}</p>{{}}<p>Yes.</p><p>{THREE}</p>"
ARTICLE = "\n".join((TITLE, ONE, SUBHEAD, TWO, "Yes.", THREE))
# Synthetic pages whose layouts are hand-written rather than produced by SyntheticPageGenerator.
LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY.format(f"<aside>{TEASER}</aside>")}
    </article><section id="comments"><h3>2 comments</h3><article><p>{REMARK}</p></article><article><p>{TEASER}</p>
    </article></section></main><aside><p>{TEASER}</p></aside><footer><p>{REMARK}</p></footer>""",
    f"""<body class="has-sidebar"><div id="cookieBar"><p>{TEASER}</p><button>OK</button></div><div id="menu">{LINKS}
    </div><div class="wrap"><div class="post-body">{BODY.format(f'<div class="ad-slot">{TEASER}</div>')}</div>
    <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div><div class="sidebar"><p>{TEASER}</p>
    </div></div><form><p>Get our letter every week.</p><input></form><div class="site-footer">{REMARK}</div></body>""",
    f"""<div class="a">{LINKS}</div><div class="b"><div class="c">{BODY.format("")}</div><div class="d"><h3>More</h3>
    {LINKS}</div><div class="e"><h3>Comments</h3><div><b>ann</b><p>{REMARK}</p></div><div><b>bo</b><p>{TEASER}</p>
    </div></div></div><div class="f">© 2024 Example. All rights reserved.</div>""",
    f"""<table><tr><td>{LINKS}<td>{BODY.format("")}<td>{LINKS}</table><div><a href="/">Imprint</a></div>""",
    f"""<article><header><h1>{TITLE}</h1></header><div class="entry-content"><p>{ONE}<h2>{SUBHEAD}</h2><blockquote>
    {TWO}</blockquote><ul><li>Yes.</ul><p>{THREE}</div><div class="share">{LINKS}</div><div class="comments">
    <p>{REMARK}</p></div></article>""",
    f"""<div class="main-nav">{LINKS}</div><div class="k3">{TEASER}</div><article>{BODY.format("")}<div id="comments">
    <div class="comment-body"><div class="text"><p>{REMARK}</p></div></div></div></article><div class="zq"><p>{TEASER}
    </p></div><div class="main-footer"><div class="content">{REMARK}</div></div>""",
    f"""<form><div class="top">{LINKS}</div><div class="qq">{BODY.format("")}</div><div class="sidebar"><p>{TEASER}</p>
    </div><div class="footer">{REMARK}</div></form>""",
    f"""<div><p>{TEASER}</p></div><div>{LINKS}</div><div><div>{BODY.format("")}</div><div><h3>{SUBHEAD}.</h3>
    {f"<div><p>{REMARK}</p></div>" * 5}</div></div><div><p>{TEASER}</p></div>""",
    BODY.format("<script>document.write('<p>no</p>')</script>"),
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(read_table(spark, sample_dir, "pages"))


def run_extraction(spark, labeller, cases):
    pages = with_colliding_columns(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(n // 2 or None, None, *case) for n, case in enumerate(cases)],
        )
    )
    return collect_and_assert_preserved(extract_main_text(pages, labeller), pages)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\t<b>b</b>c &amp;amp; &#xe9;&nbsp;&copy; </p>", ["a bc &amp; é ©"]),
        ("<div>a<p>b<p><i>c<br>d<br> <br>e</div>f", ["a", "b", "c d", "e", "f"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>a<span hidden>b</span>",
            ["a"],
        ),
        (
            '<div style="display: none"><p>a</div></b></p><![if x]>b<hr>1 < 2',
            ["b", "1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_gradients_match_finite_differences_and_batched_sequences_are_independent():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64)
        for name, values in lstm.init_weights(3, 2, rng).items()
    }
    batch = lstm.Batch(
        rng.normal(size=(8, 3)), np.array([2, 0, 5, 1]), rng.integers(2, size=8)
    )

    def compute_loss():
        logits = lstm.predict(weights, batch.inputs, batch.lengths)
        return np.mean(np.logaddexp(0, logits) - batch.labels * logits)

    for name, gradient in lstm.compute_gradients(weights, batch).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
    unbatched_logits = lstm.predict(weights, batch.inputs[2:7], np.array([5]))
    assert lstm.predict(weights, batch.inputs, batch.lengths)[2:7] == pytest.approx(
        unbatched_logits
    )


def test_extracts_exact_article_from_hand_written_layouts(spark, labeller):
    rows = run_extraction(spark, labeller, [(html,) for html in LAYOUTS])
    assert [row["text"] for row in rows] == [ARTICLE] * len(LAYOUTS)


def test_reloaded_weights_extract_same_article(spark, labeller, tmp_path):
    save_arrays(str(tmp_path / "labeller.npz"), labeller)
    [row] = run_extraction(
        spark, load_arrays(str(tmp_path / "labeller.npz")), [(LAYOUTS[0],)]
    )
    assert row["text"] == ARTICLE


def test_generalizes_to_held_out_synthetic_pages_in_another_language(spark, labeller):
    generator = SyntheticPageGenerator(prose(0, 20_000, "uk").split(), seed=99)
    rows = run_extraction(spark, labeller, [generator.compose() for _ in range(200)])
    matched_chars = sum(
        len(line)
        for row in rows
        for line in {*row["text"].split("\n")} & {*row["wanted"].split("\n")}
    )
    assert all(
        matched_chars > 0.95 * sum(len(row[column]) for row in rows)
        for column in ("text", "wanted")
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    paragraphs = [prose(seed, 30) for seed in range(4000)]
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<html><script>only()</script><p> </p><a href='", ""),
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            "\n".join(paragraphs),
        ),
        (f"{'<div>' * 5000}<article>{BODY.format('')}", ARTICLE),
    ]
    assert all(
        row["text"] == row["wanted"] for row in run_extraction(spark, labeller, cases)
    )
    assert run_extraction(spark, labeller, []) == []


def test_learns_custom_labels_from_context_alone(spark):
    def make_page(seed):
        lines = [prose(10 * seed + n, 8) for n in range(7)]
        cutoff = 1 + seed % 6
        return (
            f"<p>{'<p>'.join(lines[:cutoff])}<h3>End</h3><p>{'<p>'.join(lines[cutoff:])}",
            "\n".join(lines[:cutoff]),
        )

    train_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, None, *make_page(n)) for n in range(90)] + [(None,), (91, None, None, "")],
    )
    model = train_block_labeller(
        train_df, main_text="wanted", composed_pages=0, steps=120
    )
    assert all(
        row["text"] == row["wanted"]
        for row in run_extraction(spark, model, [make_page(n) for n in range(100, 112)])
    )


def test_training_on_empty_table_returns_model(spark):
    assert train_block_labeller(
        make_df(spark, PAGE_SCHEMA, []), composed_pages=5, steps=2
    )
