import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curblake.llm import queries
from curblake.llm.html_tree import parse
from curblake.llm.main_text import (
    Densities,
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

# All pages are synthetic.
FIRST = prose(1)
SECOND = prose(2)
THIRD = prose(3)
LINKS = "".join(f"<div><a href='/{n}'>Section {n}</a></div>" for n in range(12))
ARTICLE_HTML = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{FIRST}\nShort.\n{SECOND}"


def test_density_matches_formula_and_decreases_with_links():
    noise = 100 / 80 * 20 + 0.25 * 100
    expected = 100 / 4 * math.log(100 / 20 * 4 / 2) / math.log(math.log(noise + math.e))
    assert composite_density(100, 20, 4, 2, 0.25) == pytest.approx(expected)
    assert composite_density(100, 0, 4, 0, 0.25) > expected
    assert composite_density(100, 100, 4, 4, 0.25) == 0


def test_extracts_content_by_density_without_semantic_markup():
    page = f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div><div>(c) us</div>"
    assert main_text(page) == ARTICLE_TEXT
    densities = Densities(parse(page))
    assert densities.density_sum[densities.select()[0].index] == max(
        densities.density_sum
    )


def test_includes_headline_and_second_block_above_threshold():
    page = f"<h1>Title</h1><div>{ARTICLE_HTML}</div><div>{LINKS}</div><div><p>{THIRD}</p></div>"
    assert main_text(page) == f"Title\n{ARTICLE_TEXT}\n{THIRD}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><h1>Site</h1>{}</header>",
        "<aside><article>{}</article></aside>",
        "<form><label>{}</label></form>",
        "<section id='readerComments'><article>{}</article></section>",
        '<div class="x cookie-notice">{}</div>',
        "<div role=banner>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var a = '</div>{}';</script><style>{}</style><!-- {} -->",
    ],
)
def test_removes_boilerplate_regardless_of_length(furniture):
    noise = furniture.replace("{}", f"<p>{THIRD}</p>" * 9)
    assert (
        main_text(f"{noise}<article><p>Only this.</p></article>{noise}") == "Only this."
    )
    assert main_text(f"{noise}<div>{ARTICLE_HTML}</div>") == ARTICLE_TEXT


def test_keeps_entire_article_except_boilerplate():
    page = f"""<body class="with-sidebar"><form><div class="header-offset"><article>
        <header><h1>Title</h1><span>3 min read</span></header>
        <section><h2>A</h2>{ARTICLE_HTML}</section><div class=ad>Buy!</div><section><p>End</section>
        <ul><li><a>More</a><li><a>Even more</a><li><a>Most</a></ul><ul><li>one<li><a>two</a></ul>
        </article><div>{THIRD}</div></div></form>"""
    assert main_text(page) == f"Title\nA\n{ARTICLE_TEXT}\nEnd\none\ntwo"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; &amp;lt; </p>", "a&b <i> é😀 &lt;"),
        (
            "<p>un<b>bro</b>ken <a href='a>b'>link</a><p><b>open<br><P>next",
            "unbroken link\nopen\nnext",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>1 < 2 <3", "a\nb\nc\n1 < 2 <3"),
        ("<b><p>mis</b>nested</p></span><![odd[ x ]]><?php y ?>", "misnested"),
        ("<svg/>kept<p>cut <a href='never closed", "kept\ncut"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(6),
)
def test_handles_block_elements_entities_and_malformed_html(markup, text):
    assert main_text(f"<article>{markup}") == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / ' \" = <!-- p li a h1 body nav article script x &".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    nested = "<div>" * 20_000 + "deep"
    unclosed = "<p>a</p>" + "<i x='" * 50_000
    expected = {
        None: "",
        "": "",
        "bare": "bare",
        "<nav>x</nav>": "",
        nested: "deep",
        unclosed: "a",
    }
    rows = [(None, page) for page in expected] * 2
    result = extract_main_text(
        with_conflicting_columns(make_df(spark, "text long, html string", rows))
    )
    assert collect_multiset(result, "html", "text") == collect_multiset(
        [*expected.items()] * 2
    )
    assert_extra_columns_preserved(result)
    assert extract_main_text(make_df(spark, "html string", [])).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        body = re.search("<article>(.*)</article>", page["html"], re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            html.unescape(block).split() for block in re.split("</?(?:p|h1|br)>", body)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == collect_multiset(
        map(build_expected_row, pages)
    )
