"""Test article extraction. All sites, pages and reader comments are synthetic."""

import random
import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMAS, collect_ordered_by_id, prose
from tillwise import sizing
from tillwise.llm import queries, site_style
from tillwise.llm.main_text import extract_article_text, extract
from tillwise.llm.page_tree import PageTree
from tillwise.llm.site_style import build_style_trees
from tillwise.sizing import create_small_dataframe

ARTICLE_HTML = (
    "<h1>Title</h1><p>The story, told at some length so that it outweighs the rest.</p>"
)
ARTICLE_TEXT = "Title\nThe story, told at some length so that it outweighs the rest."

SINGLE_PAGE_CASES = {
    "": "",
    "bare  &lt;text&gt; &#233;&#xE9; a < b &amp;amp;": "bare <text> éé a < b &amp;",
    "<P>one<B>two<BR>three\n<p title='a>b'>fo<i>u</i>r</b></span><hr>5": "onetwo three\nfour\n5",
    "<title>t</title><script>'</p><p>x'</script><!-- <p>c --><style>p{}</style><p>y<p": "y",
    "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<p>a<span hidden>x</span><svg><text>x</text></svg><span class=ad>x</span>b": "ab",
    "<pre><span class=comment># kept</span></pre>": "# kept",
    "<nav><p>only a menu</nav>": "",
    f"<header><h1>Site</h1></header>{ARTICLE_HTML}<aside>x</aside><footer>x</footer>": ARTICLE_TEXT,
    f"<form><div class='has-sidebar'>{ARTICLE_HTML}<div id=sideBar2 role=complementary>x": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<form>x</form><ul><li><a href=/>x</a></ul></article><div>x": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}</div><div class='comments'><article>{'long ' * 99}</article>": ARTICLE_TEXT,
    f"<div><div>buy this</div><div>{ARTICLE_HTML}</div><div><p>first!</div></div>": ARTICLE_TEXT,
    "<article><header><h1><a href=/>T</a></h1></header><p>see <a href=/>this</a>": "T\nsee this",
    "<div>" * 5000 + "deep": "deep",
    "<blockquote>x" * 20_000: "\n".join("x" * 20_000),
    f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};": "\ufffd A \ufffd",
    "<div class='page has-sidebar'><h2>T</h2><p>text</p><div class=sidebar>x</div>": "T\ntext",
    "<article class='post tag-social category-ads'><h2>T</h2><p>text": "T\ntext",
    f"<div class=with-comments>{ARTICLE_HTML}</div><div class=comments>{'long ' * 99}": ARTICLE_TEXT,
    "<form id=page><article><h2>T</h2><p>text</article></form>": "T\ntext",
    f"<article>{ARTICLE_HTML}<h2 id=social-history>Social history</h2>": f"{ARTICLE_TEXT}\nSocial history",
    f"<article>{ARTICLE_HTML}<section><article><p>first!</article></section></article>": ARTICLE_TEXT,
    f"<article><article>{ARTICLE_HTML}</article></article>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<ol class=commentlist><li>x</ol><div role=dialog>x</div>": ARTICLE_TEXT,
}


@pytest.mark.parametrize(
    "html, text", SINGLE_PAGE_CASES.items(), ids=range(len(SINGLE_PAGE_CASES))
)
def test_extracts_article_from_single_page(html, text):
    assert extract_article_text(PageTree(html), (), {}) == text


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for html in collect_ordered_by_id(
        queries.read(spark, sample_dir, "pages"), "html", "page_id"
    ):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected.append("\n".join(filter(None, blocks)))
    assert (
        collect_ordered_by_id(queries.page_texts(spark, sample_dir), "text", "page_id")
        == expected
    )


def test_unlabelled_boilerplate_removal_is_scoped_to_host(spark):
    rng = random.Random(1)

    def build_page(index, body):
        boilerplate = (
            f"<div class=k{index}><p>Follow us, like {index} others.<p>Thanks.</div>"
        )
        return f"<article><h2>Summary</h2><p>{body}</p>{boilerplate}</article>"

    bodies = (
        [prose(rng, 9) for _ in range(7)]
        + ["a popular story"] * 4
        + [prose(rng, 200_000)]
    )
    rows = [
        (f"https://Big.example.org/{n}", build_page(n, body))
        for n, body in enumerate(bodies)
    ]
    expected = [f"Summary\n{body}" for body in bodies]
    for url in ("http://lone.example.org/", None, None, "no host"):
        rows.append((url, build_page(1, "x")))
        expected.append("Summary\nx\nFollow us, like 1 others.\nThanks.")
    rows += [("http://mirror.example.org/", "<div><p>same</div>")] * 3 + [
        (rows[0][0], None)
    ]
    expected += ["same"] * 3 + [""]

    pages_df = create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["pages"]
    )
    result_df = extract(
        pages_df.withColumns(dict.fromkeys(["text", "host"], F.lit("old")))
    )
    actual = sorted(result_df.select("page_id", "text", "n_chars", "host").collect())
    assert actual == [(n, text, len(text), "old") for n, text in enumerate(expected)]


def test_site_style_separates_short_article_from_unlabelled_comments_and_ads(spark):
    rng, rows, expected = random.Random(2), [], []
    for host, heading in (("a.example.org", "h1"), ("b.example.org", "h2")):
        for length in (400, 300, 3, 500):
            title, body = prose(rng, 3), prose(rng, length)
            article = f"<div class=q><{heading}>{title}</{heading}><p>{body}</div>"
            html = f"<div class=p>{prose(rng, 9)}</div>{article}<div class=r><p>{prose(rng, 60)}"
            rows.append((len(rows), f"http://{host}/", html))
            expected.append(f"{title}\n{body}")
    assert (
        collect_ordered_by_id(
            extract(create_small_dataframe(spark, rows, SCHEMAS["pages"])),
            "text",
            "page_id",
        )
        == expected
    )


def test_node_importance_reflects_entropy(spark):
    htmls = [
        f"<div class=a><h2>same</h2><p>{a}</p><h3>{b}</h3>"
        for a, b in zip("wxyz", "ppqq")
    ]
    rows = [(0, "http://example.org", html) for html in htmls]
    pages_df = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    tree = {
        row.node: row
        for row in build_style_trees(pages_df, min_importance=0.4).collect()
    }
    node_rows = [tree[element.node] for element in PageTree(htmls[0]).elements]
    assert [row.importance for row in node_rows] == pytest.approx(
        [0.405, 0.45, 0, 1, 0.5]
    )
    assert [row.noisy for row in node_rows] == [False, False, True, False, False]


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_boilerplate_from_small_sections_of_large_host(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    boilerplate = "<p>Follow us.<p>Thanks."
    footers = (
        [f"<div class=k>{boilerplate}"] * 12
        + ["<div class=m>" * 3000 + boilerplate] * 2
        + [""] * 3000
    )
    bodies = [prose(rng, 9) for _ in footers]
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<article><div class=s>Welcome.</div><p>{body}</p>{footer}",
        )
        for n, (body, footer) in enumerate(zip(bodies, footers))
    ]
    assert (
        collect_ordered_by_id(
            extract(create_small_dataframe(spark, rows, SCHEMAS["pages"])),
            "text",
            "page_id",
        )
        == bodies
    )


def test_node_scores_are_independent_of_tree_partitioning(spark, monkeypatch):
    rng = random.Random(4)

    def build_random_div(depth):
        inner_html = "".join(
            build_random_div(depth - 1)
            for _ in range(rng.randint(0, 2) if depth else 0)
        )
        text = rng.choice(["same", "same", "same", prose(rng, 2)])
        return f"<div class={rng.choice('aaaaabbc')}>{inner_html or text}</div>"

    rows = [
        (n, f"http://{'ab'[n % 9 == 0]}.example.org", build_random_div(5))
        for n in range(500)
    ]
    pages_df = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    results = []
    for ratio in (1000, 4):
        monkeypatch.setattr(site_style, "TIER_RATIO", ratio)
        results.append(sorted(build_style_trees(pages_df).collect()))
    unpartitioned, partitioned = results
    nodes = {
        (url, element.node)
        for _, url, html in rows
        for element in PageTree(html).elements
    }
    assert len(unpartitioned) == len(nodes)
    for expected, actual in zip(unpartitioned, partitioned, strict=True):
        assert expected[:2] == actual[:2] and expected[2:] == pytest.approx(actual[2:])
