"""Main text of made-up pages: what belongs to the article stays, what the host adds goes."""

import pytest

from roadstats.llm.host_templates import extract_text


def texts(spark, *pages, host="h"):
    rows = [(n, f"http://{host}/{n}", html) for n, html in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


@pytest.mark.parametrize("n_pages", [2, 9, 12])
def test_hosts_of_any_size_lose_their_template_and_keep_their_articles(spark, n_pages):
    page = (
        "<body><div>Menu A B</div><article><h1>Title {0}</h1><p class=byline>By Ann</p><h2>Background</h2><p>Text {0}</p>"
        "<ul><li>See also</li></ul><div class=x1>Subscribe now</div><p>End {0}</p></article></body>"
    )
    expected = [f"Title {n} By Ann Background Text {n} See also End {n}" for n in range(n_pages)]
    assert texts(spark, *[page.format(n) for n in range(n_pages)]) == expected


@pytest.mark.parametrize(
    "html,text",
    [
        ("<article><p>a</p><svg/><p>b</p></article>", "a b"),
        ("<article><p>a</p><svg><text>x</text></svg><p>b</p></article>", "a b"),
        ("<article><p title=don't>a</p><p>it's b</p></article>", "a it's b"),
        ("<article><p title='a > b' data-x = \"c > d\">a</p></article>", "a"),
        ("<article><section class='social-history'>a</section><section id=search-results-study>b</section></article>", "a b"),
        ("<article><p>a</p><div class='ad-slot'>x</div><div class=relatedArticles>y</div><div id='newsletter-box wide'>z</div></article>", "a"),
        ("<p>a &amp; b\n c</p>", "a & b c"),
        ("<p " + "a=b " * 5000, "<p " + ("a=b " * 5000).strip()),
        ("", ""),
        (None, ""),
    ],
)
def test_single_pages(spark, html, text):
    assert texts(spark, html) == [text]
