import html
import re

import numpy as np
import pytest

from clearwatch.llm.main_text import BY_LINKS, Page, extract_main_text, learn_main_text, main_text, page_texts

PAGES = "page_id long, url string, html string, text string"


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return learn_main_text(spark.read.parquet(f"{small_dir}/pages.parquet"))


def test_stored_pages(spark, small_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    got = {r.page_id: r for r in page_texts(spark, small_dir).collect()}
    assert got.keys() == pages.keys()
    for page, source in pages.items():
        article = re.search(r"<article>(.*?)(</article>|<footer>|$)", source, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[page].text == "\n".join(b for b in blocks if b)
        assert got[page].n_chars == len(got[page].text)


def test_parts_that_are_not_the_article(spark, model):
    body = "It was a long day, and nobody knew what the next one would bring. The town was quiet."
    source = f"""<body><header><a href="/">Home</a></header><div class="cookie-notice">We use cookies.</div>
      <main><h1>A &amp; B</h1><p>{body}<p>Second   <i>part</i>,\n end&#46;<ul><li>One<li>Two</ul>
      <aside>Other stories</aside><form><label>Mail</label></form><section id="comments"><p>{body}</p></section></main>
      <div id="sidebar"><p>Most read</p></div><script>var a = "<p>x</p>";</script><footer>&copy; Us</footer>"""
    plain = f"<div><a href='/a'>a</a><a href='/b'>b</a></div><div><p>{body}</p><p>{body}</p><p>{body}</p></div>"
    rows = [(1, "u", source, "x"), (2, None, None, None), (3, "", "", ""), (4, "u", "<p", ""), (5, "u", plain, ""), (6, "u", "<div>" * 3000 + "deep", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES), model).collect()}
    assert got[1] == f"A & B\n{body}\nSecond part, end.\nOne\nTwo"
    assert got[2] == got[3] == got[4] == ""
    assert got[5] == "\n".join([body] * 3)


def test_nothing_to_learn_from(spark):
    source = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul><div class='footer'>Us</div><div><p>Some text.</p><p>More.</p></div>"
    pages = spark.createDataFrame([(1, "u", source, None)], PAGES)
    assert extract_main_text(pages, learn_main_text(pages)).first().text == "Some text.\nMore."
    assert extract_main_text(pages.limit(0), learn_main_text(pages.limit(0))).collect() == []


def test_rare_marked_pages_are_found_to_learn_from(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").limit(20)
    plain = spark.range(1000, 3000).selectExpr("id AS page_id", "'<div>an article, the main story</div>' AS html")
    assert learn_main_text(stored.union(plain), sample_pages=10) != BY_LINKS


def test_unclosed_elements_end_where_they_must():
    page = Page("<p><b>one<br><p>two<ul><li>a<li>b</ul>three")
    assert [t for t in page.texts if t] == ["one", "two", "a", "b", "three"]
    assert len({b for b, t in zip(page.block, page.texts) if t}) == 5


def test_line_breaks_part_words():
    page = Page("<p>one<br>two<b>three</b><br/>four<br></p>")
    assert main_text(page, np.ones(len(page.texts))) == "one twothree four"
