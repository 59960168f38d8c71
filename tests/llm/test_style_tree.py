"""Test main-text extraction on synthetic sites with known article text."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from desktriage.llm.dom import parse_page
from desktriage.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    site_style_trees,
)
from tests.llm.support import generate_text

BOILERPLATE_NOTICE = (
    "Everything on this site is offered as it is and without any promise. " * 12
)

TEMPLATES = {
    "declared.test": (
        "<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body class='has-sidebar'>"
        "<header><h1>The Site</h1></header><nav><ul><li><a href=/a>{noise}</a><li><a href=/b>More</a></ul></nav>"
        "<script>var end = '</p>';</script><main><article><header><h1>{title}</h1></header><p>{one}"
        "<div class='ad-slot'>{noise}</div><p>{two}</article><section id='comments'><article><p>{chatter}</article>"
        "</section></main><aside>{noise}</aside><form><label>Mail</label><input></form><footer>{noise}</footer>"
    ),
    "bare.test": (
        f"<div class=a><a href=/>Home</a> <a href=/x>{{noise}}</a></div><div class=b>{BOILERPLATE_NOTICE}</div>"
        "<div class=c id=post-{n}><h1>{title}</h1><div class=d><p>{one}</p><div class=e>Tell your friends</div>"
        "<p>{two}</p></div></div><div class=f><div class=g>{noise}</div></div>"
    ),
    "tables.test": (
        f"<TABLE><TR><TD class=l><A HREF=/>Home</A><TD class=m><H1>{{title}}</H1>{{one}}<BR><BR>{{two}}<TR><TD>{BOILERPLATE_NOTICE}"
    ),
}

# Pairs of (article markup, sibling markup). Every word in the article belongs to the main text.
FULL_ARTICLE_CASES = [
    ("<h1><a href=/self>{title}</a></h1><p>{one}", ""),
    (
        "<p>{one}<ul><li>{title}<li><a href=/x>{two}</a></ul><div><a href=/y>{title}</a></div>",
        "",
    ),
    ("<h2>Ingredients</h2><p>{one}<div class=head><h2>Method</h2></div><p>{two}", ""),
    ("<p>{one}<table><tr><th>Time<td>{title}</table>", ""),
    (
        "<p>{one}<section id=social-history><header>{title}</header><p>{two}</section>",
        "",
    ),
    (
        "<h2 class=section-header>{title}</h2><p>{one} <span class=hljs-comment>{two}</span>",
        "",
    ),
    ("<p>{one} <code><span class=comment>{two}</span></code>", ""),
    (
        "",
        "<div class=comment-list><article><h1>{title}</h1><p>{chatter}</article></div>",
    ),
    ("", f"<div class=b>{BOILERPLATE_NOTICE}</div>"),
    (
        "<p>{title}",
        "<aside>{chatter}</aside><div class=comments><p>{chatter}</div><div id=left_sidebar>{chatter}",
    ),
]


def extract_standalone_text(markup: str) -> str:
    return extract_page_text(parse_page(markup, 0), {}, 0.3)


def test_removes_site_boilerplate_and_preserves_articles(spark):
    rng, rows = random.Random(1), []
    for host, template in TEMPLATES.items():
        for n in range(20):
            sizes = {
                "title": 5,
                "one": 40,
                "two": rng.randrange(1, 40),
                "noise": 6,
                "chatter": 150,
            }
            parts = {name: generate_text(rng, size) for name, size in sizes.items()}
            article = " ".join([parts["title"], parts["one"], parts["two"]])
            rows.append(
                (
                    len(rows),
                    f"https://{host}/{n}",
                    template.format(n=n, **parts),
                    article,
                )
            )
    long_text = generate_text(rng, 100_000)
    rows += [
        (
            100,
            "http://mirror.test/",
            "<nav>Menu</nav><p>The same on every page.",
            "The same on every page.",
        )
    ] * 9
    rows += [
        (101, None, "<p>No address", "No address"),
        (102, "nonsense", None, ""),
        (103, "", "", ""),
    ]
    rows += [(None, "http://long.test/", f"<p>{long_text}", long_text)]

    result_df = extract_main_text(
        spark.createDataFrame(
            rows, "page_id long, url string, html string, text string"
        )
    )
    assert result_df.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        ((*row[:2], row[3]) for row in rows), key=str
    )


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "not broadcast"])
def test_rare_layout_extraction_is_independent_of_host_size(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(
            "desktriage.llm.style_tree.F.broadcast", lambda df: df.hint("merge")
        )
    rng = random.Random(2)
    schema = "page_id long, url string, html string"
    articles = {n: generate_text(rng, 40) for n in range(20)}
    layout = f"<div class=rare><div class=b>{BOILERPLATE_NOTICE}</div><div class=c><p>{{}}</div></div>"
    rare_layout_df = spark.createDataFrame(
        [(n, "http://big.test/", layout.format(articles[n])) for n in articles], schema
    )
    common_layout_df = spark.range(20, 21_020).selectExpr(
        "id", "'http://big.test/'", "concat('<div class=usual>Story ', id)"
    )
    for pages_df in (rare_layout_df, rare_layout_df.union(common_layout_df)):
        texts = dict(extract_main_text(pages_df).select("page_id", "text").collect())
        assert {n: texts.pop(n) for n in articles} == articles
    assert texts == {n: f"Story {n}" for n in range(20, 21_020)}


def test_preserves_full_articles_and_excludes_long_boilerplate(spark):
    rng, rows = random.Random(3), []
    for host, (article, sibling_markup) in enumerate(FULL_ARTICLE_CASES):
        for _ in range(30):
            parts = {
                name: generate_text(rng, size)
                for name, size in {
                    "title": 4,
                    "one": 50,
                    "two": 9,
                    "chatter": 400,
                }.items()
            }
            text = " ".join(re.sub("<[^>]*>", " ", article.format(**parts)).split())
            markup = f"<article>{article}</article>{sibling_markup}".format(**parts)
            rows.append((len(rows), f"http://{host}.test/", markup, text))
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == [
        row[3] for row in rows
    ]


def test_node_statistics_match_reference(spark):
    rng, n_pages = random.Random(4), 40
    paragraphs = [
        rng.sample(
            ["one", "three", "seventy", generate_text(rng, 5)], rng.randrange(1, 4)
        )
        for _ in range(n_pages)
    ]
    pages = [
        ("http://a.test/", f"<div><a href=/>Home</a> page<p>{'<p>'.join(texts)}</div>")
        for texts in paragraphs
    ]
    layout_counts = Counter(map(len, paragraphs))
    text_counts = Counter(text for page_texts in paragraphs for text in page_texts)
    total_chars = sum(len(text) * count for text, count in text_counts.items())
    layout_entropy = -sum(
        count / n_pages * math.log(count / n_pages, n_pages + 1)
        for count in layout_counts.values()
    )
    recurrence = (
        sum(
            len(text) * count * math.log(count, n_pages + 1)
            for text, count in text_counts.items()
        )
        / total_chars
    )
    root_stats = (0, 1, 1, 0)
    paragraph_stats = (0, 1 - recurrence, 1, total_chars / n_pages)
    div_stats = layout_entropy, 1 - math.log(n_pages, n_pages + 1), 5 / 9, 9

    (tree,) = site_style_trees(
        spark.createDataFrame(pages, "url string, html string")
    ).collect()
    actual = sorted(
        (node.statistics for node in tree.nodes), key=lambda stats: stats[-1]
    )
    assert actual == [
        pytest.approx(stats, abs=1e-12)
        for stats in (root_stats, div_stats, paragraph_stats)
    ]


def test_wide_tree_is_pruned_to_nodes_used_by_each_page(spark):
    pages_df = spark.range(600).selectExpr(
        "'http://wide.test/' AS url", "concat('<x', id % 300, '><p>', id) AS html"
    )
    assert [len(row.nodes) for row in site_style_trees(pages_df).collect()] == [3] * 300


def test_standalone_page_retains_unmarked_boilerplate():
    page = TEMPLATES["bare.test"].format(
        n=1, title="Title", one="One.", two="Two.", noise="noise"
    )
    assert BOILERPLATE_NOTICE.strip() in extract_standalone_text(page)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&euro;\n\t c</p><p> d </p>", "a & b <i> é€ c d"),
        (
            "<p>un<b>bro</b>ken<br>broken <a href='x>y'>link</a> 1 < 2",
            "unbroken broken link 1 < 2",
        ),
        (
            "<p>seen<!-- <p>no --><span hidden>no<span>no</span>no</span><button>no</button> too",
            "seen too",
        ),
        (
            "<article><h1>Title</h1><ul><li>one<li>two</ul><table><tr><td>x<td>y</table>",
            "Title one two x y",
        ),
        ("<nav>Menu</nav><article></article><footer>Foot</footer>", ""),
        (f"<form><p>{BOILERPLATE_NOTICE}</form>", ""),
        (
            "<form><nav>Menu</nav><main><p>One form around it all</main></form>",
            "One form around it all",
        ),
        ("<article class=a>first</article><article class=b>other</article>", "first"),
        ("<div>" * 5000 + "deep", "deep"),
        ("text</div></p><script>never closed", "text"),
    ],
    ids=range(10),
)
def test_extracts_text_from_standalone_page(markup, text):
    assert extract_standalone_text(markup) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"& x",
                "<p>",
                "</p>",
                "<li>",
                "<nav>",
                "<!--",
                "<h1>",
                "<svg",
                "<article>",
            ]
        )
    )
)
def test_malformed_html_produces_whitespace_normalized_text(fragments):
    text = extract_standalone_text("".join(fragments))
    assert text == " ".join(text.split())


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            spark.createDataFrame([], "page_id long, url string, html string")
        ).count()
        == 0
    )
