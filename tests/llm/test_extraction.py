"""Main text: held-out pages by their own markup, layouts the sample lacks, gradients, and odd pages. Pages are made up."""

import tracemalloc

import numpy as np
import pytest

from lectern.llm import extraction


@pytest.fixture(scope="module")
def pages(medium_dir):
    import pyarrow.parquet as pq

    return pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()


@pytest.fixture(scope="module")
def model(pages):
    return extraction.train_labeller([p["html"] for p in pages[:150]])


def main_text(model, html):
    blocks = extraction.page_blocks(html)
    return [text for (_, text), keep in zip(blocks, model.label([blocks])[0]) if keep]


def test_held_out_pages(model, pages):
    right = 0
    for p in pages[150:]:
        want = [text for path, text in extraction.page_blocks(p["html"]) if "article" in path.split()]
        right += main_text(model, p["html"]) == want
    assert right / len(pages[150:]) > 0.97


def test_other_layouts(model):
    body = "".join(f"<p>This is a long sentence number {i} of the story, with <i>some</i> words &amp; more.</p>" for i in range(6))
    html = f"""<html><body><header class="site"><h1>The Site</h1></header><div class="menu"><ul><li>Home<li>News</ul></div>
      <div class="cookie-notice"><p>We use cookies.</p></div><div id="content">{body}<div class="comments"><p>Nice text, thanks!</p><p>I disagree.</p></div></div>
      <aside><p>Most read</p></aside><form><p>Subscribe</p></form><footer>All rights reserved</footer></body></html>"""
    got = main_text(model, html)
    assert got == [f"This is a long sentence number {i} of the story, with some words & more." for i in range(6)]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b></b>", "", "</head><body><p>"])
def test_head_without_end_tag(start):
    head = "<html><head><meta charset=utf-8><title>Title</title><noscript><img src=x>pixel</noscript><style>p {}</style>\n"
    assert [text for _, text in extraction.page_blocks(f"{head}{start}The story.<p>It goes on.")] == ["The story.", "It goes on."]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = extraction.BlockLabeller.untrained(rng)
    model.output += rng.normal(0, 1, model.output.shape).astype(np.float32)
    x = extraction.block_vectors([("html body p", "a b"), ("html nav li", "c"), ("article p", "d e f"), ("footer", "g")])
    labels = np.array([1.0, 0.0, 1.0, np.nan])

    def loss():
        p = model.forward(x, [3, 1])[0][:3].astype(float)
        return -np.mean(labels[:3] * np.log(p) + (1 - labels[:3]) * np.log(1 - p))

    grads = model.gradients(x, [3, 1], labels)
    for w, g in zip([model.inputs[0], model.recurrent[0], model.inputs[1], model.recurrent[1], model.output], grads):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        before = w[at]
        w[at] = before + 1e-2
        high = loss()
        w[at] = before - 1e-2
        assert abs((high - loss()) / 2e-2 - g[at]) < 2e-3
        w[at] = before


def test_small_tables_and_odd_pages(spark, medium_dir, tmp_path):
    assert extraction.page_texts(spark, medium_dir).where("n_chars > 0").count() == 250
    rows = [(1, None, None), (1, "u", ""), (None, "u", "<p>&nbsp;<script>x"), (4, "u", "<article><p>" + "long word " * 50_000), (5, "u", "</p></b><<>&#0;<![CDATA[x")]
    spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' text").write.parquet(f"{tmp_path}/pages.parquet")
    got = extraction.page_texts(spark, str(tmp_path)).collect()
    assert len(got) == 5 and all(r.text is not None and r.n_chars == len(r.text) for r in got)


def test_nested_lists_and_tables_keep_what_they_stand_in():
    page = '<ul class="story"><li>one<ul class="comments"><li>reply<li>again</ul><li>two</ul><table class="data"><tr><td>a<table class="inner"><tr><td>b<td>c</table><td>d<tr><td>e</table>'
    paths = {text: set(path.split()) for path, text in extraction.page_blocks(page)}
    assert all("story" in paths[t] for t in ("one", "reply", "again", "two"))
    assert [t for t in paths if "comments" in paths[t]] == ["reply", "again"]
    assert [t for t in paths if "data" in paths[t]] == ["a", "b", "c", "d", "e"]
    assert [t for t in paths if "inner" in paths[t]] == ["b", "c"]


def test_long_page_beside_short_ones_needs_little_memory():
    model = extraction.BlockLabeller.untrained(np.random.default_rng(2))
    model.output[:] = np.random.default_rng(3).normal(0, 1, len(model.output))
    block = [("html body ul li", "one item")]
    pages = [block * 30_000, *[block * n for n in range(40)], []]
    tracemalloc.start()
    labels = model.label(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(own) for own in labels] == [len(page) for page in pages]
    assert peak < 400 << 20
    for page, own in zip(pages[1:6], labels[1:6], strict=True):
        assert model.label([page])[0].tolist() == own.tolist()
