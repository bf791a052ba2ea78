"""Main text of pages: held-out accuracy on labelled layouts, and odd pages."""

import random

from fundlens.llm.blocks import page_blocks
from fundlens.llm.extraction import extract_main_text, train_field, training_chains
from tests.llm.rows import prose

# Pages made up for the tests.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>A &amp; B</h1><p><b>First
  part</b>, caf&eacute;.<br>More.<p>Second &lt;tag&gt; part ends here, with enough words to read.</p>
<div class="comments"><p>Nice read, thank you for the words.</p></div></article>
<footer>&copy; Site</footer></body></html>"""


def test_labelled_layouts_that_the_training_never_saw():
    rng = random.Random(7)
    chains = training_chains([prose(rng, rng.randrange(3, 25)) + "." for _ in range(300)], pages=500)
    field = train_field(chains[:400])
    pairs = [(a, b) for rows, labels in chains[400:] for a, b in zip(field.decode(rows), labels)]
    assert sum(a == b for a, b in pairs) > 0.97 * len(pairs)


def test_pages_of_every_kind(spark):
    long = "<article>" + "<p>word after word.</p>" * 20_000 + "</article>"
    pages = [ARTICLE, None, "", "<p>", "<<<>&;</b></p></article>", long, ARTICLE]
    frame = spark.createDataFrame([(i, f"u{i}", h, "x") for i, h in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extract_main_text(frame).collect()}
    expected = "A & B\nFirst part, café. More.\nSecond <tag> part ends here, with enough words to read."
    assert found[0].text == found[6].text == expected and found[0].n_chars == len(expected)
    assert [found[i].text for i in (1, 2, 3)] == ["", "", ""]
    assert found[5].text.count("\n") == 19_999
    assert extract_main_text(frame.limit(0)).count() == 0


def test_unfinished_markup_loses_no_text():
    assert [b.text for b in page_blocks("<div>a<p>b<li>c</div>d <i>e</i> f<br>g <!-- x --> &copy")] == \
        ["a", "b", "c", "d e f g ©"]


def test_a_head_left_open_hides_no_text():
    head = "<html><head><meta charset=utf-8><title>T</title><script>var a = 1;</script>\n"
    for rest in ("<body><p>Some text.</p></body></html>", "<p>Some text.", "Some text.", "<b>Some</b> text."):
        assert [b.text for b in page_blocks(head + rest)] == ["Some text."]


def test_formulas_are_part_of_their_sentence():
    page = "<p>Let <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1 in TeX</annotation></math> hold.</p>"
    assert [b.text for b in page_blocks(page)] == ["Let a=1 hold."]
