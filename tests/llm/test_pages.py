"""Url rules and main text of pages, on small invented rows."""

import html
import re

import pytest

from txnrisk.llm.html_text import extract_main_text, main_text, page_texts
from txnrisk.llm.url_filter import SITE_RULES, RuleTrie, host_and_path, judge_urls, page_verdicts

URLS = [
    ("https://a.example.org/es/1?x=/en/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://EXAMPLE.org/en/18#/es/", "example.org", "/en/18", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
    ("http://x.com/de", "x.com", "/de", None, "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://x.net?org/", "x.net", "", None, "allow"),
    ("http://É.org/Ü", "É.org", "/Ü", "org/", "allow"),
    ("mailto:a@b.org", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules(spark):
    df = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, SITE_RULES).collect()}
    assert got == dict(enumerate(URLS))
    assert judge_urls(df.where("false"), SITE_RULES).count() == 0
    assert judge_urls(df, []).where("verdict = 'block'").count() == 0


def test_longest_rule_wins_and_block_wins_ties():
    trie = RuleTrie([("block", "b.a/"), ("allow", "b.a/x/"), ("block", "b.a/x/yy"), ("allow", "c/"), ("block", "c/")])
    assert trie.longest("z.b.a", "/x/y") == ("b.a/x/", "allow")
    assert trie.longest("b.a", "/x/yyy/z") == ("b.a/x/yy", "block")
    assert trie.longest("c", "/") == ("c/", "block")


def test_verdicts_match_plain_search(spark, sf_small):
    for r in page_verdicts(spark, sf_small).collect():
        fits = [(len(rule), rule, verdict) for verdict, rule in SITE_RULES if ("." + r.host).endswith("." + rule.split("/")[0]) and r.path.startswith(rule[rule.index("/"):])]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))


PAGE = """<html><head><title>T</title><script>if (a<b) {"</p>"}</script></head><body class="page ad-free"><header><p>Site name and a rather long slogan of the site</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/x>Other</a></ul></nav><div class="cookie-notice">We use cookies on this site, as all sites do, and say so at length.</div>
<article><h1>Title &amp; more</h1><p>First&nbsp;  paragraph of <b>some</b>
 length, long enough.<br>Next line.</p><p>Short.<p>Last one &lt;here&gt; is also of some length.<div class=comments><p>Reader: I have a long opinion about this.</div></article>
<aside>Related things to read that nobody asked for</aside><form><label>Mail</label></form><footer>&copy; all rights</footer></body></html>"""


def test_article_without_other_parts():
    assert main_text(PAGE) == "Title & more\nFirst paragraph of some length, long enough. Next line.\nShort.\nLast one <here> is also of some length."


def test_page_without_article_element():
    menu = "<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>" * 3
    body = "<div><h2>Head</h2><p>" + "some words " * 30 + "</p><p>" + "more words " * 30 + "</p></div>"
    text = main_text(menu + body + menu)
    assert text.startswith("Head\nsome words") and "Two" not in text


@pytest.mark.parametrize("longest", [30, 300])
def test_page_with_a_div_for_each_paragraph(longest):
    menu = "<div><div><a href=1>One</a></div> <div><a href=2>Two</a></div></div>"
    lines = ["Head", "some words " * 30, "Short.", "more words " * longest, "Also short.", "last words " * 30, "End."]
    blocks = "".join(f"<div>{x}</div>" for x in lines)
    for page in (f"<body>{menu}<div>{blocks}</div>{menu}</body>", f"<body>{menu}{blocks}{menu}</body>"):
        assert main_text(page) == "\n".join(x.strip() for x in lines)


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'article class="post comments-open"', "form id=page", 'section class="no-share"'])
def test_names_do_not_discard_the_article(wrapper):
    text = "<h1>Head</h1><p>" + "some words " * 30 + "</p><p>Short.</p><div class=share>Tell your friends</div>"
    beside = "<div class=sidebar><p>What others read on this site today</p></div>"
    page = f"<body>{beside}<{wrapper}>{text}</{wrapper.split()[0]}>{beside}</body>"
    assert main_text(page) == "Head\n" + ("some words " * 30).strip() + "\nShort."


def test_long_comments_beside_an_article():
    comments = "<div class=comments>" + "<p>" + "an opinion " * 50 + "</p></div>"
    assert main_text(f"<article><p>{'some words ' * 30}</p></article>{comments}") == ("some words " * 30).strip()


TEXT = "<h1>Head</h1><p>" + "some words " * 30 + "</p><p>Short.</p>"
PLAIN = "Head\n" + ("some words " * 30).strip() + "\nShort."


@pytest.mark.parametrize("beside", ["<div><a href=1>One</a> <a href=2>Two</a></div>", "<header><p>All about the site and its many pages</p></header>"])
def test_parts_of_main_beside_the_article(beside):
    assert main_text(f"<main>{beside}<article>{TEXT}</article>{beside}</main>") == PLAIN
    assert main_text(f"<main><header><h1>Head</h1></header>{TEXT[13:]}</main>") == PLAIN


@pytest.mark.parametrize("name", ["comments", "commentList", "comment-section"])
def test_comments_longer_than_the_article(name):
    comments = f"<div class={name}>" + "<article><p>" + "an opinion " * 90 + "</p></article>" * 3 + "</div>"
    for page in (f"<article>{TEXT}{comments}</article>", f"<main><article>{TEXT}</article>{comments}</main>", f"<body><div>{TEXT}</div>{comments}</body>"):
        assert main_text(page) == PLAIN


def test_names_of_other_parts():
    notice = "<div class=cookieBanner>We use cookies, as all sites do.</div>"
    assert main_text(f"<article>{notice}{TEXT}<p class=share-price>The share price fell.</p></article>") == PLAIN + "\nThe share price fell."


@pytest.mark.parametrize("page", [None, "", "   ", "<nav>Menu</nav>", "<article", "<!-- only"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "<p>a" * 20_000, "x"), (2, "<p>a", "x")], "page_id long, html string, text string")
    assert sorted(len(r.text) for r in extract_main_text(df).collect()) == [0, 1, 39_999]
    assert extract_main_text(df.where("false")).count() == 0


def test_articles_of_the_table(spark, sf_small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    rows = page_texts(spark, sf_small).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|<[^>]*$|$)", pages[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)
