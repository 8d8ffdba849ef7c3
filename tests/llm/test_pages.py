"""Main text extraction, and the cut against all labellings."""

import random
from itertools import product
from time import process_time

from etlsmith.llm.pages import content_side, extracted, main_text

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; tail</h1><p>One <b>bo</b>ld   word.<p>Two&nbsp;lines<br>here.</p><div class=ad>Buy now.</div><!-- <p>gone</p> -->
<p>Three &lt;b&gt;.</p><form>Name <input></form></article><aside>Also read this.</aside><section id="comments"><p>First comment.</p></section>
<footer>&copy; me</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Head & tail\nOne bold word.\nTwo lines here.\nThree <b>."
    assert [main_text(x) for x in (None, "", " ", "<p></p>", "<script>x", "<!-- x")] == [""] * 6
    assert main_text("plain words") == "plain words"
    assert main_text("<div>" * 3000 + "<p>Deep text here.</p>" * 3000).count("\n") == 2999
    assert main_text('<p title="open>One.</p><p>Two.</p>') == "One.\nTwo."


def test_unclosed_tags_in_boilerplate():
    # Made-up pages; closing tags of list items, paragraphs and cells may be left out.
    for inside in ("<ul>" + "<li><p>Link" * 300 + "</ul>", "<table>" + "<tr><td>Cell" * 300 + "</table>", "<li><p>Link" * 300):
        for tag in ("nav", "aside", "footer"):
            assert main_text(f"<{tag}>{inside}</{tag}><p>The article is here.</p>") == "The article is here."


def test_drawings_and_formulas():
    # Made-up pages.
    for empty in ('<svg class="x" />', "<svg/>", "<math/>", '<svg href="a=b/"/>', "<svg aria-hidden=true />", "<svg width=1/>drawn</svg>", "<svg><text>drawn</text></svg>"):
        assert main_text(f"<p>One.{empty}</p><p>Two.</p><svg>drawn</svg><p>Three.</p>") == "One.\nTwo.\nThree.", empty
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x{=}2</annotation></semantics></math>"
    assert main_text(f"<p>Let {formula} hold.</p>") == "Let x=2 hold."


def test_names_are_hints():
    # Made-up pages with common layouts.
    text = "The article says what it says, in whole sentences."
    for page in (
        f'<div class="layout has-sidebar"><article><p>{text}</p></article></div>', f'<div class="ad-free"><p>{text}</p><p>{text}</p></div>',
        f'<div class="page-with-comments"><div><p>{text}</p></div></div><footer>Contact us here</footer>', f'<div id="sidebar-layout"><main><p>{text}</p></main></div>',
        f'<p data-caption="a hidden gem">{text}</p>',
    ):
        assert text in main_text(page), page
    assert main_text(f'<p>{text} <a title="The hidden cost">Costs</a> rise.</p>') == f"{text} Costs rise."
    page = f'<article><p>{text}</p><section class="related-work"><p>{text}</p></section><div class="ad">Buy now.</div><div class="ad-box top">Buy more.</div></article>'
    assert main_text(page) == f"{text}\n{text}"
    assert main_text(f'<article><p>{text}</p></article><section id="comments">' + "<p>I read it all, and I agree.</p>" * 5 + "</section>") == text


def test_hidden_elements_end_where_they_should():
    # Made-up pages.
    for mark in ("hidden", 'aria-hidden="true"', "style='color:red; display : none'", 'HIDDEN=""'):
        assert main_text(f"<p>One.</p><div {mark}><div>no</div>no<p>no</div><p>Two <span {mark}>no <span>no</span></span>words.</p>") == "One.\nTwo words.", mark


def test_time_grows_with_the_page():
    # Made-up page: long stretches of text and of links take turns.
    part = "<p>A sentence of the article, which is long enough.</p>" * 40 + "<div class=x>" + "<p><a href=x>link to</a></p>" * 40 + "</div>"
    spent = []
    for times in (50, 400):
        began = process_time()
        main_text(part * times)
        spent.append(process_time() - began)
    assert spent[1] < 30 * spent[0]


def test_cut_is_minimal():
    pick = random.Random(5)
    for _ in range(200):
        n = pick.randrange(1, 8)
        lean = [pick.uniform(-3, 3) for _ in range(n)]
        edges = [(pick.randrange(n), pick.randrange(n), pick.uniform(0, 2)) for _ in range(pick.randrange(12))]
        edges = [e for e in edges if e[0] != e[1]]
        cost = lambda kept: sum(abs(x) for i, x in enumerate(lean) if (x > 0) != (i in kept)) + sum(w for a, b, w in edges if (a in kept) != (b in kept))
        best = min(cost({i for i, x in enumerate(bits) if x}) for bits in product((0, 1), repeat=n))
        assert abs(cost(content_side(lean, edges)) - best) < 1e-6


def test_frame(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, None, None)], "page_id long, html string, text string")
    assert sorted(len(r.text) for r in extracted(pages).collect()) == [0, len(main_text(PAGE))]
    assert extracted(pages.limit(0)).collect() == []
