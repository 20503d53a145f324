"""Tests for HTML main-text extraction. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.html_extraction import extract_main_text, main_text
from tests.awkward import make_df
from tests.comparison import rows_of
from tests.llm.samples import prose, with_conflicting_columns

A, B, C, OTHER = (prose(seed, 45).replace("\n", " ") for seed in range(4))
STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
TEXT = f"Title\n{A}\n{B}\n{C}"
LINKS = (
    "<ul>"
    + "<li><a href='/'>Another page, and more, of the site</a></li>" * 12
    + "</ul>"
)
NOISE = f"<p>{OTHER}</p>"

LAYOUTS = {
    "landmarks": f"""<html><head><title>Tab</title><style>p{{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article></main>
        <aside>{NOISE * 9}</aside><footer>{NOISE}</footer>""",
    "named boxes": f"""<div id="header">Site</div><div class="cookie-notice">{OTHER}</div>
        <div class="page has-sidebar"><div class="post">{STORY}</div>
        <div id="sideBar">{NOISE}</div><div id="comments">{NOISE * 9}</div></div>""",
    "nameless boxes": f"""<div class="x1">{LINKS}</div><div class="x2">Buy now.</div>
        <div class="x3"><div>{STORY}</div></div><div class="x4">© 2020, a site</div>""",
    "nameless comments": f"""<div class="x1">We use biscuits, as all do, to serve you.</div>
        <div class="x2">{STORY}</div><div class="x3">{f"<div><b>ana</b>{NOISE}</div>" * 4}</div>""",
    "comments as inner articles": f"""<article>{STORY}<section><article>{NOISE}</article>
        <article>{NOISE * 9}<article>{NOISE}</article></article></section></article>""",
    "an article around the page": f"""<article><aside>{NOISE * 9}</aside>
        <article><h2>Title</h2><p>{A}<p>{B}<p>{C}</article></article>""",
    "a titled inner article": f"""<article><div>{NOISE * 3}</div><article>{STORY}</article>""",
    "sections": f"""<div><section><h1 id="related-ads">Title</h1><p>{A}<p>{B}</section>
        <section><pre><span class="comment">{C}</span></pre></section></div>""",
    "two headers": f"""<header><h1>Site</h1></header><div class="story">
        <header><h1>Title</h1></header><p>{A}<p>{B}<p>{C}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>© a site</table>",
    "split in parts": f"""<div><h1>Title</h1><div class="part"><p>{A}<p>{B}</div>
        <div class="ad-slot">{OTHER}</div><div class="part"><p>{C}</div>{LINKS}</div>""",
    "one box per paragraph": f"""{LINKS}<div><div>Title</div><div>{A}</div><div>{B}</div>
        <div>{C}</div></div><div>Imprint</div>""",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{A}<br><br>{B}<br/>{C}</div>",
    "clutter inside": f"""<article><header><h1>Title</h1></header><p>{A}<span class=ad>Buy</span>
        <script>let p = "</p>";</script><div class="share">Share</div><section><p>{B}</section>
        <form><label>Mail</label><button>Go</button></form><p hidden>{OTHER}<p>{C}</p>{LINKS}
        <div style="display: none">{OTHER}</div><section class=comments>{NOISE}</section>""",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{STORY}</div><footer>End</footer></form>",
    "misleading wrapper": f"""<div>Welcome</div><div class="content-sidebar-wrap"><article>{STORY}
        </article><aside>{NOISE}</aside></div>""",
    "unclosed tags": f"<article><h1>Title<p><b>{A}<br><p><i>{B}</b><p>{C}</article><footer>End",
    "bare paragraphs": f"<nav>{LINKS}</nav>{STORY}<footer>{NOISE}</footer>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


def test_link_density_penalizes_longer_container():
    teasers = f"<div><div>{f'<p><a href=x>{OTHER}</a> more</p>' * 8}</div></div>"
    assert main_text(f"{teasers}<div><div>{STORY}</div></div>") == TEXT


def test_selects_first_article_on_tie():
    assert (
        main_text("<article>one, two</article><article>six, ten</article>")
        == "one, two"
    )


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> a &amp;lt; b&#33;\n\t<em>un</em>broken <!-- no --><a href=x>link</a> &copy;</p>"
    assert main_text(page) == "a &lt; b! unbroken link ©"


def test_lists_quotes_and_cells_are_blocks_in_document_order():
    inner = "<ul><li>a<li>b<ol><li>c</ol></ul><blockquote>d</blockquote><table><td>e<td>f</table>"
    assert main_text(f"<div><p>{A}</p>{inner}g</div>").split("\n") == [A, *"abcdefg"]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div><footer>{NOISE}</footer>"
        )
        == ""
    )


def test_prefers_short_article_over_long_boilerplate():
    assert (
        main_text(f"<div class=ad>{OTHER}</div><article><p>Hi.</article><footer>{A}")
        == "Hi."
    )


@pytest.mark.parametrize(
    "rest", ['<a id="x', "<!-- b <p>c", "<script>b", "<a " * 300_000], ids=len
)
def test_truncated_html_does_not_leak_markup(rest):
    assert main_text(f"<p title='>'>1 < 2 {rest}") == "1 < 2"


MARKUP = "< > </ <p> </p> <div> </div> <a> <li> <td> <![ <!-- --> <? &# &#x110000; x , <script>"


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(parts=st.lists(st.sampled_from([*MARKUP.split(), " ", "&#" + "9" * 5000])))
def test_arbitrary_markup_yields_nonempty_normalized_lines(parts):
    lines = main_text("".join(parts)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_extract_main_text_handles_edge_cases(spark, any_size):
    pages = [(1, None), (2, ""), (None, "plain"), (3, "<p>x"), (3, "<p>x")]
    pages += [(4, "<div>" * 20_000 + "deep"), (5, f"<p>{A}" * 5000)]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", pages)
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    assert rows_of(extracted_df.select("page_id", "text")) == [
        *[(None, "plain"), (1, ""), (2, ""), (3, "x"), (3, "x"), (4, "deep")],
        (5, "\n".join([A] * 5000)),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
