"""Main text of made-up web pages, with and without telling markup."""

import random

from starhouse.llm.page_templates import deduce_templates, extract_text, main_text, read_page

_rng = random.Random(8)
WORDS = ["river", "stone", "lamp", "cloud", "paper", "green", "élan", "Straße"]


def sentence(n=12):
    return " ".join(_rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_markup_of_one_page():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <script>var t = "</p>";</script><div id="left-sidebar"><p>Popular</div>
      <article><header><h1>A &amp; B&nbsp;&lt;c&gt;</h1></header><p>One <b>bo</b>ld<br>line \n\t here<p>Two<!-- <p>gone</p> -->
      <div class="ad">Buy</div><form><p>Mail <input name=m> <button>Go</button></form><ul><li>first<li>second</ul>
      <table><tr><td>cell<td>next</table><a title="a>b">link</a> 1 < 2
      <section class="comments"><article><p>Nice!</article></section></article><footer>&copy; Site</footer><p hidden>x</p></body>"""
    assert main_text(html) == "A & B <c>\nOne bold line here\nTwo\nfirst\nsecond\ncell\nnext\nlink 1 < 2"
    for odd in ("", "   ", "<", "<p", "<!--", "<script>", "</div></p>", "<nav>menu</nav>", '<a "' * 2000):
        assert main_text(odd) == ("<" if odd == "<" else "")
    assert main_text("no markup at all &eacute;") == "no markup at all é"
    assert len(read_page("<div>" * 500)[0]) == 501


def page(body, number):
    """A page without telling names: the host's template has fixed texts around and inside the changing ones."""
    return (f"<html><body><div class='a1'><a href='/x'>Start</a> <a href='/y'>Contact us</a></div><div class='b{number}'>"
            f"<p>Share this page with friends</p>{''.join(f'<p>{text}</p>' for text in body)}<p>Was this helpful?</p></div>"
            f"<div class='c'><p>Edited in Example Town</p></div></body></html>")


def test_template_of_a_host(spark):
    bodies = [[sentence(), sentence(20)] for _ in range(12)]
    bodies += [bodies[0]] * 30  # copies show nothing about the template
    rows = [(i, f"https://User@News.example.org:80/{i}", page(body, i), "clash") for i, body in enumerate(bodies)]
    rows += [(100 + i, "http://copies.example.org/", page(bodies[0], i), "clash") for i in range(9)]
    rows += [(200, None, page(bodies[1], 1), None), (201, "no address", None, None), (None, "http://news.example.org", "", None),
             (0, rows[0][1], rows[0][2], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    templates = {r["host"]: r for r in deduce_templates(pages).collect()}
    assert set(templates) == {"news.example.org"} and len(templates["news.example.org"]["fixed"]) == 4
    got = extract_text(pages).collect()
    assert len(got) == len(rows)
    texts = {r["page_id"]: r["text"] for r in got}
    for i, body in enumerate(bodies):
        assert texts[i] == "\n".join(body)
    assert texts[201] == texts[None] == ""
    assert "\n".join(bodies[1]) in texts[200] and "\n".join(bodies[0]) in texts[105]
    assert extract_text(pages.limit(0)).count() == 0
