"""Personal data and page text.  All names, numbers and secrets are made up."""

import random
import re
import time

import pytest

from riskline.llm.html_text import extract_text, main_text
from riskline.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, luhn

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def by_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def test_base_spans_equal_whole_text_patterns():
    rng = random.Random(1)
    bits = ["12", "3", ".", "@", "+", "a", "-", " ", "(", "0", "4111 1111 1111 1111", "b.c", "1.2.3.4", "+1 (202) 555-0100"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == by_patterns(text), text


def test_added_kinds():
    text = (
        "IBAN: GB82 WEST 1234 5698 7654 32, api_key = 'Zx81kfQ02mmPq7' and https://ann:pw@host.example/x; "
        "IBAN: GB00 WEST 1234 5698 7654 32, see https://host.example/x"
    )
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k not in BASE_KINDS] == [
        ("address", "ann:pw@host.example"),
        ("account", "GB82 WEST 1234 5698 7654 32"),
        ("secret", "Zx81kfQ02mmPq7"),
    ]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "1" * 200000), (None, "a@b.cd"), (None, "a@b.cd")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in got) == [(0, 1), (0, 1), (1, 0), (2, 0), (3, 0)]


PROSE = "The river, which had been low all summer, rose in the night. By morning the bridge was gone."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies, and you must agree.</div>
<div id="story"><h2>High&nbsp;water</h2><p>{PROSE}<p>It took   <b>ten</b> days &amp; nights.<br>Then it fell.
<form><input name=q>Search</form><p>{PROSE}</p></div>
<section class="comments"><p>{PROSE} I was there, reader.</p></section><footer>&copy; Nobody</footer>"""


def test_article_without_its_surroundings():
    want = f"High water {PROSE} It took ten days & nights. Then it fell. {PROSE}"
    assert main_text(PAGE) == want


STORY = f"<h2>High water</h2>{f'<p>{PROSE}</p>' * 9}"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="has-sidebar"><article>{STORY}</article><div class="sidebar"><p>{PROSE}</p></div></div>',
        f'<div id="page-with-comments"><main>{STORY}</main><div class="comments"><p>{PROSE}</p></div></div>',
        f'<form action="/"><div class="has-sidebar">{STORY}</div></form><footer>Nobody</footer>',
        f"<nav>Home<article>{STORY}</article>",
        f'<article>{STORY}</article><div class="comments">{STORY * 2}</div>',
    ],
)
def test_wrapper_named_like_noise_keeps_its_article(page):
    assert main_text(f"<body>{page}</body>") == " ".join(["High water"] + [PROSE] * 9)


@pytest.mark.parametrize(
    "page",
    [
        f"<article><section>{STORY}</section><section><p>The end.</p></section></article>",
        f"<div><div>{STORY}</div><div><p>The end.</p></div></div>",
        f"<main><h2>High water</h2><div>{STORY[19:]}</div><div class='share'>Share</div><p>The end.</p></main>",
        f"<div><h2>High water</h2><div>{STORY[19:]}<p>The end.</p></div></div>",
    ],
)
def test_article_in_several_containers_stays_whole(page):
    assert main_text(f"<body><nav>Home</nav>{page}</body>") == " ".join(["High water"] + [PROSE] * 9 + ["The end."])


def test_names_made_from_headings_or_topics_stay():
    inside = [
        '<h2 id="related-work">Other towns</h2>', '<section id="social-impact"><p>Many moved away.</p></section>',
        '<div id="form-of-government"><p>A council rules.</p></div>', '<p class="share-price">Shares fell by half.</p>',
    ]
    noise = '<div class="share-buttons">Share</div><div id="related_links"><p>More news</p></div><section class="comments"><p>I was there.</p></section>'
    for tag in ("article", "main"):
        page = f"<body><{tag}>{STORY}{''.join(inside)}{noise}</{tag}></body>"
        end = "Other towns Many moved away. A council rules. Shares fell by half."
        assert main_text(page) == " ".join(["High water"] + [PROSE] * 9 + [end])


def test_long_teaser_beside_the_article_goes():
    teaser = f"<div><p>{PROSE * 3}</p></div>"
    for tag in ("article", "main"):
        assert main_text(f"<body>{teaser}<{tag}>{STORY}</{tag}>{teaser}</body>") == " ".join(["High water"] + [PROSE] * 9)


@pytest.mark.parametrize("tag", ["div", "b", "article", "section class='comments'"])
def test_deep_pages_take_time_in_proportion(tag):
    def seconds(depth):
        page, start = f"<{tag}><p>x" * depth, time.process_time()
        main_text(page)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 8 * seconds(10_000) + 1


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (None, "u", "<p>a<b>b</b> < c", 1), (4, "u", "<div " * 5000, 1)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(df).collect()}
    assert got[1] == got[2] == ("", 0)
    assert got[None] == ("ab < c", 6)
    assert extract_text(df.limit(0)).collect() == []
