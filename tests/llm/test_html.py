"""Main text of pages: held-out labelled pages, hand-written pages and odd markup."""

from html.parser import HTMLParser

import pytest

from ledgerflow.llm import html_text
from ledgerflow.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return html_text.train(labelled_pages())


def test_held_out_pages(model):
    right = total = 0
    for source in labelled_pages(200, seed=7):
        elements = html_text.parse(source).elements
        found = model.marginals(elements)
        for element, p in zip(elements, found):
            above = elements[element.parent].label if element.parent >= 0 else html_text.FRAME
            element.label = above if element.label is None else element.label
            total += element.size
            right += element.size * ((p > 0.5) == (element.label == html_text.ARTICLE))
    assert right / total > 0.99


def test_article_without_its_surroundings(model):
    source = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head>
    <body><header class="site-header"><a href="/">Site</a></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><!-- <p>no</p> -->
    <article><h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b>word,\n  &lt;p&gt; and <a href="x>y">a link</a>.<br>Second line.
    <p>Unclosed paragraph with more of the story told here.<div class="ad">Buy now.</div>
    <p>Last paragraph of the story.</p></article>
    <aside class="sidebar"><h3>Popular</h3><p>Other story.</p></aside>
    <section class="comments"><h2>Comments</h2><div><p>I liked this story very much, thanks.</p></div></section>
    <form><label>Mail</label><button>Send</button></form><footer>&copy; 2024 Site</footer></body></html>"""
    assert html_text.main_text(source, model) == (
        "Café & bar First boldword, <p> and a link. Second line. "
        "Unclosed paragraph with more of the story told here. Last paragraph of the story.")


def test_marginals_equal_the_sum_over_all_states(model):
    elements = html_text.parse("<body><nav>x</nav><div class=post><p>Some text. More.</p><ul><li>a</ul></div></body>").elements
    found = model.marginals(elements)
    prior = (1.0, 0.05, 0.0)
    totals, articles = 0.0, [0.0] * len(elements)
    for code in range(3 ** len(elements)):
        states = [code // 3**i % 3 for i in range(len(elements))]
        weight = prior[states[0]]
        for i, element in enumerate(elements):
            for sign in html_text._signs(element):
                weight *= model.signs.get(sign, (1, 1, 1))[states[i]]
            if i:
                rows = model.moves.get((element.tag, element.name), model.usual)
                weight *= rows[states[element.parent]][states[i]]
        totals += weight
        articles = [a + weight * (s == html_text.ARTICLE) for a, s in zip(articles, states)]
    assert found == pytest.approx([a / totals for a in articles], abs=1e-6)


def test_odd_pages(spark, model):
    rows = [(1, "u", None), (2, None, ""), (2, None, ""), (3, "u", "<"), (4, "u", "</p></div><p"), (5, "u", "<p>" * 3000 + "deep"),
            (6, "u", "<article><p>" + "long text. " * 50_000), (None, "u", "<script>never closed <p>x"), (7, "u", '<a title="x')]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = html_text.page_texts(pages, model=model).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == texts[None] == "" and texts[6] == ("long text. " * 50_000).strip()
    assert html_text.page_texts(pages.where("false"), model=model).count() == 0


class ArticleText(HTMLParser):
    """Text inside ``<article>`` as a browser would read it, advert and comment sections left out."""

    BREAKS = {"p", "h1", "h2", "h3", "li", "ul", "ol", "div", "br", "hr", "table", "tr", "td", "th", "blockquote", "pre", "section"}

    def __init__(self):
        super().__init__()
        self.inside, self.parts = False, []

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if self.inside and tag in self.BREAKS:
            self.parts.append(" ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if self.inside and tag in self.BREAKS:
            self.parts.append(" ")

    def handle_data(self, data):
        if self.inside:
            self.parts.append(data)


def test_stored_pages_give_the_text_of_their_article(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    sources = {r.page_id: r.html for r in pages.collect()}
    for r in html_text.page_texts(pages).collect():
        reader = ArticleText()
        reader.feed(sources[r.page_id] or "")
        assert r.text == " ".join("".join(reader.parts).split()), r.page_id


def test_sections_of_an_article_stay_whatever_their_names(model):
    """Hand-written pages: topics that sound like page furniture, formulas, void tags, unclosed elements."""
    paragraph = "<p>The measured values agree with the theory in all cases. They were taken twice.</p>"
    plain = "The measured values agree with the theory in all cases. They were taken twice."
    for name in ("discussion", "related-work", "search-results", "comments-on-method", "advertising-history"):
        source = (f"<body><nav><ul><li><a href=/>Menu</a></ul></nav><article><h1>Title of it</h1>{paragraph * 3}"
                  f'<section class="{name}"><h2>Heading</h2>{paragraph * 2}</section>{paragraph}</article>'
                  '<div class="comments"><div><p>Nice text, thanks.</p></div><div><p>I agree.</p></div></div></body>')
        assert html_text.main_text(source, model) == f"Title of it {' '.join([plain] * 3)} Heading {' '.join([plain] * 3)}", name
    source = (f"<body><article>{paragraph}<p>It is super<wbr>cali<img src=x>fragil and <math><mi>x</mi><mo>=</mo><mn>2</mn>"
              "<annotation>x=2</annotation></math>.<br>Next <object data=y>shown</object>.</p><svg><p>After the drawing, "
              f"text goes on as before.</p>{paragraph}</article></body>")
    assert html_text.main_text(source, model) == (
        f"{plain} It is supercalifragil and x=2. Next shown. After the drawing, text goes on as before. {plain}")
