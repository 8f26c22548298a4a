"""Tests for article extraction, using synthetic pages built around known articles."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crestcast.llm.articles import extract_article_paragraphs, extract_articles
from crestcast.llm.queries import page_articles
from tests.llm.support import (
    assert_columns_preserved,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, sample_dir


def generate_sentence(seed, n_words):
    return f"{generate_text(seed, n_words // 2)}, {generate_text((seed, 'rest'), n_words // 2)}."


def wrap_in_tag(tag, texts):
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


def links(seed):
    return f"<ul>{wrap_in_tag('li', (f'<a href=/{n}>{generate_text((seed, n), 4)}</a>' for n in range(6)))}</ul>"


def make_comments(tag, n_comments=6):
    posts = (
        f"<div>user {n}</div><p>{generate_sentence(('post', n), 70)}</p>"
        for n in range(n_comments)
    )
    return wrap_in_tag(tag, posts)


def extract_article_text(page):
    return " ".join(extract_article_paragraphs(page))


NOISE = generate_sentence("noise", 30)

# Each layout has a placeholder for the headline and one for the article body.
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>{NOISE}</p></header><nav>{links(1)}</nav><main><article>"
        f"<header>{{headline}}<p>by someone</p></header>{{body}}<footer>{NOISE}</footer></article>"
        f"<section id=comments>{make_comments('article')}</section></main><aside><p>{NOISE}</aside>"
        f"<form><p>{NOISE}</p><input name=q><button>Go</button></form><footer>{NOISE}</footer>"
    ),
    "named": (
        f"<div class='page has-sidebar'><div id=cookieNotice><p>{NOISE}</div><div class=top-menu>"
        f"{links(2)}</div><div class=post>{{headline}}<div class=entry-content>{{body}}"
        f"<div class=ad>{NOISE}</div></div><div class=post-comments>{make_comments('div')}</div></div>"
        f"<div class=sidebar><p>{NOISE}<p>{NOISE}</div></div>"
    ),
    "unnamed": (
        f"<div class=k1>{links(3)}</div><div class=k2><div class=k3>{{headline}}{{body}}"
        f"<div>{links(4)}</div></div><div class=k4><h3>6 opinions</h3>{make_comments('div class=k5')}"
        f"</div><div class=k6><p>{NOISE}</p>{links(5)}</div></div><div class=k7>(c) someone</div>"
    ),
    "table": (
        f"<table><tr><td>{links(6)}<td>{{headline}}{{body}}<td><p>{NOISE}{links(7)}"
        "<tr><td colspan=3>(c) someone</table>"
    ),
    "one form": (
        f"<form><div class=menu>{links(8)}</div><div id=content>{{headline}}{{body}}</div></form>"
    ),
    "framed": (
        f"<div class=sidebar-right><div class=widget><div class=post>{{headline}}{{body}}</div>"
        f"</div><div class=sidebar><div class=content><p>{NOISE}<p>{NOISE}</div></div></div>"
    ),
    "with states": (
        f"<div class=menu-closed><div class='menu open'>{NOISE}</div>"
        f"<div class='post comments-open'>{{headline}}{{body}}</div></div>"
    ),
    "unclosed": f"<nav>{links(9)}<div class=ad>{NOISE}</div><article>{{headline}}{{body}}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_paragraphs", [1, 3, 40])
@pytest.mark.parametrize("style", ["<p>{}</p>", "<p><b>{}<br>", "{}<br><br>"])
def test_extracts_article_from_each_layout(layout, n_paragraphs, style):
    article = [*(generate_sentence(n, 60) for n in range(n_paragraphs)), "Yes."]
    body = "".join(map(style.format, article))
    page = LAYOUTS[layout].format(headline="<h1>A headline</h1>", body=body)
    assert extract_article_paragraphs(page) == ["A headline", *article]


def test_keeps_siblings_that_continue_top_scoring_container():
    long_paragraphs = [generate_sentence(n, 80) for n in range(5)]
    short_paragraph = generate_sentence("short", 6)
    page = (
        f"<div><h2>Title</h2><p>{NOISE}</p><div class=part>{wrap_in_tag('p', long_paragraphs)}</div>{links(1)}"
        f"<div class=other>Something else</div><div class=part><p>{short_paragraph}</div><h2>More</h2></div>"
    )
    assert extract_article_paragraphs(page) == [
        "Title",
        NOISE,
        *long_paragraphs,
        short_paragraph,
    ]


def test_prefers_short_article_matching_title_over_long_anonymous_comments():
    posts = wrap_in_tag(
        "div class=k3",
        (f"<p>{generate_sentence(('post', n), 70)}</p>" for n in range(6)),
    )
    page = (
        "<title>A long headline | Site</title><main><div class=k1><h1>A long headline</h1>"
        f"<p>Brief.</p><div class=ad-300x250>{NOISE}</div></div><div class=k2>{posts}</div></main>"
    )
    assert extract_article_text(page) == "A long headline Brief."


@pytest.mark.parametrize(
    "boxed, own, headings",
    [
        ("A long headline", "", ["A long headline"]),
        ("Site", "", []),
        ("A long headline", "<h1>Its own</h1>", ["Its own"]),
    ],
)
def test_keeps_headline_in_separate_container_if_it_matches_title(boxed, own, headings):
    body = [generate_sentence(n, 60) for n in range(3)]
    page = (
        f"<title>A long headline | Site</title><div class=k1><div class=k2><h1>{boxed}</h1></div>"
        f"<div class=k3>{own}{wrap_in_tag('p', body)}</div></div>"
    )
    assert extract_article_paragraphs(page) == [*headings, *body]


def test_links_lower_container_score_and_commas_raise_it():
    link_paragraphs = wrap_in_tag(
        "p", [f"<a href=x>{generate_sentence(n, 90)}</a> more" for n in range(4)]
    )
    assert (
        extract_article_text(
            f"<div class=a>{link_paragraphs}</div><div class=b><p>{NOISE}</div>"
        )
        == NOISE
    )
    plain, with_commas = "aa bb cc dd", "a, b, c, dd"
    assert (
        extract_article_text(
            f"<div class=a><p>{plain}</div><div class=b><p>{with_commas}</div>"
        )
        == with_commas
    )


def test_selects_first_container_when_scores_tie():
    page = "<div class=a><div><p>tie one</div></div><div class=b><div><p>tie two</div></div>"
    assert extract_article_text(page) == "tie one"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x41;&nbsp;\n\t z &unknown;",
            "a&b <p> éA z &unknown;",
        ),
        ("<p>in<b>li</b>ne<br>next</p><P>upper</P>", "inline next upper"),
        ("<p title='a > b'>1 < 2<!-- <p>no</p> --></p>", "1 < 2"),
        ('<p>a<script>x = "</p><p>no"</script>b<style>p {}</style></p>', "ab"),
        ("<p>seen</p><p hidden>no</p><p style='display: none'>no</p>", "seen"),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</article>",
            "a b c d e f",
        ),
        ("<article><p><a href=x>all link</a></article>", "all link"),
        ("<pre>x <span class=comment># stays</span></pre>", "x # stays"),
        ("</div></p>bare text<p", "bare text"),
        (f"<p>&#{'9' * 5000};", "�"),
        (f"<nav>{links(1)}</nav><footer>{NOISE}</footer>", ""),
        (links(1), ""),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


FRAGMENTS = '<p> </p> <div> </div> <article> <a\thref=x> </a> <td> <table> <li> <!-- < > " = & a ,'


@given(
    st.lists(st.sampled_from([*FRAGMENTS.split(" "), " ", "<nav>", "<h1>", "<script>"]))
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b><p>", "</span>", "<li><ul>", '<a b="', "<td><p>"]
)
def test_parses_pathological_nesting_in_linear_time(unit):
    start_time = time.process_time()
    assert "first" in extract_article_text(f"<article><p>first</p>{unit * 50_000}last")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_article = [generate_sentence(n % 50, 100) for n in range(20_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (None, wrap_in_tag("p", long_article)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    result_df = extract_articles(
        with_conflicting_columns(pages.selectExpr("*", "'old' AS text"))
    )
    texts = ["", "", "twice", "twice", " ".join(long_article)]
    expected = [(page_id, text, len(text)) for (page_id, _), text in zip(rows, texts)]
    assert collect_sorted(result_df, "page_id", "text", "n_chars") == expected
    assert_columns_preserved(result_df)
    assert extract_articles(pages.limit(0)).count() == 0
    assert "Exchange" not in get_physical_plan(result_df)


def test_sample_page_output_matches_article_elements(spark):
    expected = []
    for page in pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(page_articles(spark, sample_dir("sf0.1")), "*") == sorted(
        expected
    )
