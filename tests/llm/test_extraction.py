import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, with_conflicting_columns, generate_text
from vaultloom.llm import queries
from vaultloom.llm.extraction import extract_main_text
from vaultloom.llm.style_tree import PageTree

ARTICLE_HTML = (
    f"<h1>Title</h1><p>{generate_text(1, 30)}</p><p>{generate_text(2, 30)}</p>"
)
ARTICLE_TEXT = f"Title\n{generate_text(1, 30)}\n{generate_text(2, 30)}"
HTML_FRAGMENTS = '<p> </p> <div> </div> <article> </article> <h1> </h1> <header> <li> <td> <!-- <script> < > " ='.split()
HTML_FRAGMENTS += ["<a href=x>", "text", "&amp"]


def pages(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def alone(markup):
    return PageTree("", markup).main_text({}, 0.6)


def unmarked_page(seed):
    """Return the HTML and expected text of a page with no semantic markup.

    The page has a long boilerplate notice and a boilerplate widget embedded in a short article.
    """
    blocks = [
        generate_text(seed, 4),
        generate_text(seed + 1000, 20),
        generate_text(seed + 2000, 20),
    ]
    widget = f"<div class=q><p>{generate_text(-1, 25)}</p><p>{seed} readers</p></div>"
    article = f"<div class=b><h2>{blocks[0]}</h2><p>{blocks[1]}</p>{widget}<p>{blocks[2]}</p></div>"
    return (
        f"<div class=a>{generate_text(-2, 150)}</div>{article}<div class=c>{generate_text(-3 - seed % 2, 12)}</div>",
        "\n".join(blocks),
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x63;\n\t <B>d</B>e<br>f<P>f", "a &lt; b c de\nf\nf"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2<style>p{}</style></p>',
            "1 < 2",
        ),
        (
            "<p>a<span hidden>b<span>c</span></span><button>d</button>e</p><div style='display: none'><p>f</div>",
            "ae",
        ),
        (
            "<article><h1>h</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><a href=x>e</a></article>",
            "h\na\nb\nc\nd\ne",
        ),
        ("no markup at all", "no markup at all"),
        (f"a&#{'9' * 5000};b", "a\ufffdb"),
        ("<nav>only a menu</nav>", ""),
        (
            f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<form>Sign up</form></main><aside>{generate_text(3, 300)}</aside>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<div id=readerComments><article><p>{generate_text(3, 300)}</article></div></article>",
            ARTICLE_TEXT,
        ),
        (
            f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div><div>{generate_text(3, 90)}</div></div></div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{ARTICLE_HTML}<ul><li><a href=1>More</a><li><a href=2>news</a></ul></div><div class=cookie-bar>Agree</div>",
            ARTICLE_TEXT,
        ),
        (
            "<article><header><h1>Title</h1><p>Posted today</p></header><p>Text</p><footer>Tags</footer></article>",
            "Title\nText",
        ),
        (
            f"<h1>Title</h1><section><p>{generate_text(1, 30)}</section><section><p>{generate_text(2, 30)}</section><div>End</div>",
            ARTICLE_TEXT,
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            f"<table><tr><td>Site<tr><td><p>{generate_text(3, 20)}<td>{ARTICLE_HTML}<td>{generate_text(4, 20)}<tr><td>End</table>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{ARTICLE_HTML}<h3>2 Comments</h3><div><p>{generate_text(3, 90)}</div><p>{generate_text(4, 9)}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<div><article>{generate_text(3, 90)}</article></div><p class=cookiebar>Agree</article>",
            ARTICLE_TEXT,
        ),
        (
            "<div class=post-header><h1>Title</h1><p>Posted today</div><div class=text><p>Text</div>",
            "Title\nText",
        ),
    ],
    ids=range(18),
)
def test_single_page_extraction_uses_markup_heuristics(markup, expected):
    assert alone(markup) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>Title</h1><div>{}</div><div>{}</div><div>{}</div></main><div>Imprint</div>",
        "<h1>Title</h1><div>{}</div><div>{}</div><div>{}</div>",
        "<div><h1>Title</h1><div><p>{}<p>{}</div><div class=ad>Buy</div><div><p>{}</div></div>",
        "<div><h1>Title</h1><p>{}<p>{}</div><div class=ad>Buy</div><div><p>{}</div>",
        "<div><div class=lead><h1>Title</h1><p>{}</div><div><div>{}</div></div><section>{}</section></div>",
        "<main><h1>Title</h1><div><div>{}</div></div>{}<p>{}</main>",
    ],
)
def test_extracts_full_article_across_dom_subtrees(layout):
    paragraphs = [generate_text(seed, 30) for seed in range(3)]
    assert alone(layout.format(*paragraphs)).splitlines() == ["Title", *paragraphs]
    assert (
        alone(layout.replace("<h1>Title</h1>", "").format(*paragraphs)).splitlines()
        == paragraphs
    )


def test_removes_only_boilerplate_siblings_of_article(spark):
    articles = [
        [generate_text(10 * seed + i, 20) for i in range(4)] for seed in range(30)
    ]
    boilerplate = f"<div>{generate_text(-1000, 25)}</div>"
    layout = f"<main><h1>{{}}</h1><div>{{}}</div>{boilerplate}<div>{{}}</div><div>{{}}</div>{boilerplate}</main>"
    rows = [
        (f"http://site.example/{i}", layout.format(*blocks))
        for i, blocks in enumerate(articles)
    ]
    text_by_page = collect_by_id(
        extract_main_text(pages(spark, rows)), "text", "page_id"
    )
    assert text_by_page == dict(enumerate(map("\n".join, articles)))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_nonempty_trimmed_blocks(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in alone("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_style_tree_removes_sitewide_boilerplate(spark, broadcast_nodes):
    html_pages, articles = zip(*map(unmarked_page, range(30)))
    rows = [
        (f"http{'s' * (i % 2)}://{'Site' if i % 3 else 'site'}.example/{i}", markup)
        for i, markup in enumerate(html_pages)
    ]
    other_site_row = ("http://other.example/", html_pages[0])
    text_by_page = collect_by_id(
        extract_main_text(
            pages(spark, [*rows, other_site_row]), broadcast_nodes=broadcast_nodes
        ),
        "text",
        "page_id",
    )
    assert text_by_page.pop(30) == alone(html_pages[0]) != articles[0]
    assert text_by_page == dict(enumerate(articles))


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_handles_duplicate_pages_and_edge_case_rows(spark, broadcast_nodes):
    paragraphs = [generate_text(seed, 10) for seed in range(20_000)]
    rows = [
        *[("http://copies.example/", ARTICLE_HTML)] * 50,
        ("http://copies.example/none", None),
        ("http://long.example/", "<p>".join(["<article>", *paragraphs])),
        (None, ARTICLE_HTML),
        ("not a url", ""),
    ]
    results = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "host", "text", "nodes"),
        broadcast_nodes=broadcast_nodes,
    ).collect()
    assert Counter(row.text for row in results) == {
        ARTICLE_TEXT: 51,
        "": 2,
        "\n".join(paragraphs): 1,
    }
    assert {row.host for row in results} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize("folder_name", ["medium_folder", "large_folder"])
def test_job_extracts_article_from_every_sample_page(spark, request, folder_name):
    sf_dir = request.getfixturevalue(folder_name)
    expected = []
    for page in pq.read_table(f"{sf_dir}/pages.parquet").sort_by("page_id").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_articles(spark, sf_dir).collect()) == expected
