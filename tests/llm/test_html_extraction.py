import html
import random
import re
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.html_blocks import parse_blocks
from ordermill.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    build_site_style_tree,
)
from tests.llm.corpus import (
    row_multiset,
    random_text,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_page_without_hints(page_number: int, blocks: list[str]) -> str:
    """Build a synthetic page whose markup does not distinguish boilerplate from content."""
    title, *paragraphs = blocks
    return (
        "<div><h1>The Daily Example</h1><p>All the news that we could make up, every day</p></div>"
        f"<div><div><h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}<div>Tell your friends</div></div>"
        f"<div><p>{['Buy a lamp today', 'Chairs at half the price'][page_number % 2]}</p></div></div>"
        f"<div><p>You are visitor {page_number}. We store nothing about you, and we promise to keep it so.</p>"
        f"<address>{title[:9]}</address></div>"
    )


def test_query_extracts_article_from_each_page(spark, data_dir):
    expected = Counter()
    for page in read_table_rows(data_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert row_multiset(queries.html_extraction(spark, data_dir), "*") == expected


def test_entropy_removes_host_boilerplate_without_markup_hints(spark):
    rng = random.Random(1)
    articles = [
        [random_text(rng, 5), *(random_text(rng, 40) for _ in range(rng.randint(1, 5)))]
        for _ in range(31)
    ]
    base_urls = ["HTTPS://News.test:443/", "http://news.test/"] * 15 + [
        "http://other.test/"
    ]
    rows = [
        (n, f"{base_urls[n]}{n}", make_page_without_hints(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    texts = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert [texts[n] for n in range(30)] == [
        "\n\n".join(blocks) for blocks in articles[:30]
    ]
    assert "Buy a lamp today" in texts[30] and "Tell your friends" in texts[30]

    tree = {
        row.node: row
        for row in build_site_style_tree(pages).filter("host = 'news.test'").collect()
    }
    nodes = {
        block.text: tree[block.element.path[-1]] for block in parse_blocks(rows[0][2])
    }
    assert (
        nodes["The Daily Example"].pages,
        nodes["The Daily Example"].importance,
    ) == (30, 0)
    assert nodes["Buy a lamp today"].content == pytest.approx(0.203795, abs=1e-6)
    assert nodes[articles[0][0]].content == 1


def test_keeps_article_when_all_host_pages_are_identical(spark):
    rows = [
        (
            n,
            f"http://mirror.test/{n}",
            "<nav>Home</nav><h1>Title</h1><p>The same story.</p>",
        )
        for n in range(9)
    ]
    assert row_multiset(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "text"
    ) == {("Title\n\nThe same story.",): 9}


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a &amp;lt; b&#x21;\n\t c<br>d<b>e</b></p><ul><li>f<li>g</ul>",
            "a &lt; b! c de\n\nf\n\ng",
        ),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>x<footer>no</footer></article>",
            "T\n\nx",
        ),
        (
            '<p>x</p><div class="cookieNotice">no</div><div id="comments"><article>no</article></div><aside>no',
            "x",
        ),
        (
            '<div class="has-sidebar shadow"><p>x <button>no</button></p><form><p>no</form><p hidden>no</div>',
            "x",
        ),
        ("<form><div>no</div><article><p>x</p></article></form>", "x"),
        (
            '<div><a href="/">Home</a> | <a href="/b">About</a></div><p>See <a href="/c">this</a> too',
            "See this too",
        ),
        (
            "<div class=a1><h1>T</h1><p>the story</div><div class=a2><div><p>no</div><div><p>no",
            "T\n\nthe story",
        ),
        (
            "<p>no<section><h1>T</h1><p>first part</section><section><p>rest</section>",
            "T\n\nfirst part\n\nrest",
        ),
        (
            '<div class="post"><header><h1>T</h1></header>a<br>b<br> <br>c</div>',
            "T\n\na b\n\nc",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d", "a\n\nb\n\nc\n\nd"),
        (
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + '; <a href="' + "<!--" * 9,
            "deep \N{REPLACEMENT CHARACTER}",
        ),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page(source, text):
    assert extract_page_text(source) == text


def test_handles_edge_case_rows(spark):
    long_text = very_long_text().replace("\n", " ")
    rows = [
        *[(1, "http://a.test", "<p>😀")] * 2,
        (None, None, "x"),
        (2, "::", None),
        (3, "http://a.test", ""),
    ]
    rows.append((4, "b", long_text))
    extracted = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    expected = [
        (1, "😀", 1),
        (1, "😀", 1),
        (None, "x", 1),
        (2, "", 0),
        (3, "", 0),
        (4, long_text, len(long_text)),
    ]
    assert row_multiset(extracted, "page_id", "text", "n_chars") == Counter(expected)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
