"""Article extraction on pages made up for the tests."""

import pytest

from foldwise.llm.articles import extract_articles, main_text

STORY = "<p>The river rose for three days and the <b>old</b> bridge held, to everyone&#39;s surprise.</p><p>Short.</p>"
STORY += "<ul><li>one boat lost<li>two boats found</ul><p>On the fourth day the <a href=x>water</a>\n\n fell &amp; the\tmarket opened again.<br>Late."
TEXT = (
    "The river rose for three days and the old bridge held, to everyone's surprise. Short. one boat lost two boats found "
    "On the fourth day the water fell & the market opened again. Late."
)
LINKS = "<a href=1>Home</a> <a href=2>World news</a> <a href=3>Weather</a>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav>{LINKS}</nav><article>{STORY}</article><footer>All rights reserved</footer></body></html>",
        f"<body class='with-sidebar'><div class='site-header'>{LINKS}</div><div><div id=post>{STORY}</div></div><div class=sideBar>{LINKS}</div>",
        f"<form id=page><main>{STORY}<form><input><p>Your name</p></form><section class='post comments'><p>{'What a story! ' * 40}</p></section></main></form>",
        f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div>",
        f"<title>River</title><script>if (a<b) '</p>'</script><style>p{{}}</style><!-- <p>draft</p> --><article>{STORY}<div class=ad>Buy boats now</div></article>",
        f"<div role=dialog>We use cookies to make this page better for all of you.</div><aside><p>{'Another story. ' * 30}</p></aside><div>{STORY}",
        f"<article>{STORY}",
    ],
)
def test_only_the_article_is_kept(page):
    assert main_text(page) == TEXT


def test_titles_inside_and_above_the_text_are_kept():
    assert main_text(f"<article><header><h1>Flood</h1></header>{STORY}</article>") == f"Flood {TEXT}"
    assert main_text(f"<div><h1>Flood</h1><div>{STORY}</div></div><div>{LINKS}</div>") == f"Flood {TEXT}"


def test_odd_pages(spark):
    odd = [None, "", "plain text,\n no markup < 3 &lt;", "<nav>only a menu</nav>", "<p>cut <a hre", "<p>" + "word " * 300_000, "<!--" * 50_000, "<a " * 50_000, "<div>" * 5000 + "deep"]
    pages = spark.createDataFrame([(k, h, "x") for k, h in enumerate([*odd, odd[2]])], "page_id int, html string, article string")
    found = {r["row"]["page_id"]: r["article"] for r in extract_articles(pages).collect()}
    assert [found[k] for k in (0, 1, 2, 3, 4, 6, 7, 8, 9)] == ["", "", "plain text, no markup < 3 <", "", "cut", "", "", "deep", found[2]]
    assert len(found[5]) == 1_499_999
    assert extract_articles(pages.limit(0)).count() == 0
