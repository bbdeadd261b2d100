"""Page extraction, nearest neighbours and quality grades on small tables."""

import time

import numpy as np
import pytest

from tidemark.llm import graded_quality, main_text, nearest
from tidemark.llm.suffix_order import suffix_array

PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
<article><h1>Head &amp; line</h1><p>First, with <b>bold</b>
  text, and commas,<br>enough of them.<p>Second &lt;one&gt;.</article>
<div class="comments"><p>A long comment, with commas, many, many, and more, still more words here.</p></div>
<footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "Head & line\nFirst, with bold text, and commas, enough of them.\nSecond <one>."),
    ("", ""), ("<nav>menu</nav>", ""), ("plain text", "plain text"), ("<p>open", "open"), ("<!-- <p>no</p> -->", "")])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_short_parts_beside_the_longest_are_kept():
    long = "\n".join(["Long text, with many words, " * 10 + "and an end."] * 10)
    menu = "<ul><li><a href='/a'>First page</a></li><li><a href='/b'>Second page</a></li></ul>"
    page = (f"<div><div><h1><a href='/'>Title</a></h1></div>{menu}<div><h2>More pages</h2>{menu}</div><div><p>Short lead.</p><div>"
            + "".join(f"<p>{x}</p>" for x in long.split("\n")) + "</div><div><h2>Note</h2><p>Brief.</p></div></div></div>")
    assert main_text.main_text(page) == f"Title\nShort lead.\n{long}\nNote\nBrief."


TEXT = "<p>First paragraph, with commas, and a good length.</p><p>Second.</p>"
REVIEWS = "<div class='user-reviews'>" + "<p>I liked it, really, a lot, more than ever.</p>" * 30 + "</div>"


@pytest.mark.parametrize("page", [
    f"<div class='container no-sidebar'>{TEXT}</div>",
    f"<div class='has-sidebar'>{TEXT}<div class='sidebar'>More, and more.</div></div>",
    f"<div class='widget-area'><div>{TEXT}</div></div><div class='adbox'>Buy, buy, buy.</div>",
    f"<article class='post comments-open'>{TEXT}</article>{REVIEWS}",
    f"<article class='widget'>{TEXT}{REVIEWS}</article><div>Our site, since 1999.</div>",
    f"<form id='page'><div>{TEXT}</div><input></form><footer>Us</footer>",
    f"<html><head><title>T</title><body><div>{TEXT}</div>",
    f"<nav><a href='/'>Home</a></nav><table><tr><td>{TEXT}</table>"])
def test_names_never_remove_the_article(page):
    assert main_text.main_text(page) == "First paragraph, with commas, and a good length.\nSecond."


def test_parts_of_a_paragraph_stay_in_one_line():
    page = "<article><p>One <svg><text>icon</text></svg><button>Press</button> two<input> <x-y>three</x-y>, 4 < 5.<p title='>'>Six</article>"
    assert main_text.main_text(page) == "One two three, 4 < 5.\nSix"


@pytest.mark.parametrize("part", ["<p ", "<div>", "<a b=\"", "<!--", "</p>", "<li>x", "<script>", "<svg>", "= "])
def test_time_grows_with_broken_pages(part):
    """Pages of a megabyte, made up of one broken part; time that grows with the square would take hours."""
    began = time.process_time()
    main_text.main_text("<ul><a " + part * (1_000_000 // len(part)))
    main_text.main_text("Text" + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 60


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, PAGE, 1), (1, PAGE, 1), (2, None, 2)], "page_id long, html string, main_text int")
    found = main_text.with_main_text(pages).orderBy("page_id").collect()
    assert [r.main_text.count("\n") for r in found] == [2, 2, 0] and found[2].main_text == ""


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=12) for i in range(500)}
    vectors |= {i: vectors[3] for i in range(500, 560)}
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] * 12), (None, [1.0] * 12)]
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table.where("vec_id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect()
    ids = np.array(sorted(vectors))
    all_vectors = np.stack([vectors[i] for i in ids])
    for q in ids[ids % 20 == 0]:
        score = np.einsum("ij,ij->i", np.tile(vectors[q], (len(ids), 1)), all_vectors)
        best = [ids[k] for k in np.lexsort((ids, -score)) if ids[k] != q][:7]
        assert [r.vec_id for r in found if r.query_id == q] == best
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_grades_on_held_out_texts(spark):
    """Made-up texts whose grade is the number of good words among two."""
    rng = np.random.default_rng(2)
    rows = [(i, int(a) + int(b), " ".join([*(f"w{k}" for k in rng.integers(0, 50, 20)), "fine" if a else "poor", "kind" if b else "rude"]))
            for i, (a, b) in enumerate(rng.random((1500, 2)) < 0.7)]
    table = spark.createDataFrame(rows + [(9_999, 0, None)], "doc_id long, grade int, text string")
    model = graded_quality.fit_grades(table.select("doc_id", "text"), table.where("doc_id < 1000"))
    tested = graded_quality.grade(table.where("doc_id >= 1000"), model).collect()
    right = [round(r.graded.expected) == r.grade for r in tested if r.text]
    assert np.mean(right) > 0.95 and len(tested) == 501
    assert model.thresholds[0] < model.thresholds[1]


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 50)).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_array(text, 100).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
