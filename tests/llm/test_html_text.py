"""Tests for main text extraction. All pages, notices, ads and reader comments are synthetic."""

import pytest

from hangarworks.llm.html_text import extract_main_text, main_text
from tests.llm.corpora import make_sentences

TITLE = "A title of the story"
PARAGRAPHS = [make_sentences(seed, 1 + seed % 4) for seed in range(6)] + ["Short."]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
BOILERPLATE_TEXT = make_sentences(99, 2)


def wrap_in_tags(texts, tag="p"):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


BODY_HTML = wrap_in_tags(PARAGRAPHS)
SHORT_COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{make_sentences(50 + n, 2)}</p></div>'
    for n in range(4)
)
LONG_COMMENTS_HTML = "".join(
    f"<article><p>{make_sentences(60 + n, 20)}</p></article>" for n in range(5)
)
TEASER_HTML = "<article><h1>Teaser</h1><p>One line.</p></article>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main>
        <article><header><h1>{TITLE}</h1></header><div>{BODY_HTML}</div>
        <footer>{BOILERPLATE_TEXT}</footer></article>
        <section id="comments">{LONG_COMMENTS_HTML}</section></main><aside>{BOILERPLATE_TEXT}</aside>""",
    "named": f"""<div id="header">{BOILERPLATE_TEXT}</div><div class="cookieNotice"><p>{BOILERPLATE_TEXT}</p></div>
        <div class="page has-sidebar"><div class="content"><h1>{TITLE}</h1>
        {wrap_in_tags(PARAGRAPHS[:3])}<div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div>
        {wrap_in_tags(PARAGRAPHS[3:])}</div><div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div>
        <div class="site-footer">{BOILERPLATE_TEXT}</div>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{BOILERPLATE_TEXT} <a href="/ok">Agree</a></div>
        <div><div><h1>{TITLE}</h1><div>{BODY_HTML}<ul>{NAV_LINKS_HTML}</ul></div></div><div>{SHORT_COMMENTS_HTML}</div></div>
        <div>{BOILERPLATE_TEXT}</div>""",
    "sections": f"""<ul>{NAV_LINKS_HTML}</ul><div><h2>{TITLE}</h2>
        <section>{wrap_in_tags(PARAGRAPHS[:2])}</section>
        <div><a href="/buy">{BOILERPLATE_TEXT}</a></div>
        <section>{wrap_in_tags(PARAGRAPHS[2:])}</section></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>{TITLE}</h1>{BODY_HTML}<tr><td>{BOILERPLATE_TEXT}</table>",
    "in a form": f"""<form><ul>{NAV_LINKS_HTML}</ul><div><h1>{TITLE}</h1>
        {wrap_in_tags(PARAGRAPHS, "div")}</div></form>
        <form><label>{BOILERPLATE_TEXT}</label><button>Send</button></form>""",
    "outweighed": f"""<div><h1>{TITLE}</h1>{BODY_HTML}</div>
        <div><a href="/all">Responses</a>{SHORT_COMMENTS_HTML * 12}</div>""",
    "generated names": f"""<div><h1>Site</h1><p>Slogan</p></div><div class="post x3ad9">
        <header><h2>{TITLE}</h2></header><div class="c-7ad1f">{BODY_HTML}</div></div>
        <div class="topAd2">{BOILERPLATE_TEXT * 9}</div>""",
    "states in names": f"""<div class="post format-aside comments-open"><h2>{TITLE}</h2>{BODY_HTML}</div>
        <div class="comments comments-open">{SHORT_COMMENTS_HTML * 12}</div>""",
    "headed comments": f"""<div><h2>{TITLE}</h2>{BODY_HTML}</div>
        <div><h3>48 Comments</h3>{SHORT_COMMENTS_HTML * 12}</div>""",
    "unnamed sidebar": f"""<div><h1>{TITLE}</h1>{BODY_HTML}</div>
        <div>{wrap_in_tags([BOILERPLATE_TEXT * 4] * 3)}<ul>{NAV_LINKS_HTML}</ul></div><ul>{NAV_LINKS_HTML * 9}</ul>""",
    "title apart": f"<ul>{NAV_LINKS_HTML}</ul><h1>{TITLE}</h1><div>{BODY_HTML}</div><p>{BOILERPLATE_TEXT}</p>",
    "bare": f"<ul>{NAV_LINKS_HTML}</ul><h1>{TITLE}</h1>"
    + "".join(f"<p>{text}" for text in PARAGRAPHS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>var end = '</p>';</script></head>"
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_prefers_short_article_over_surrounding_unlabeled_boilerplate():
    article_text = make_sentences(7, 4)
    blocks = [
        f"<ul>{NAV_LINKS_HTML}</ul>",
        f"<p>{article_text}</p>",
        *[f"<p>{BOILERPLATE_TEXT}</p><ul>{NAV_LINKS_HTML}</ul>"] * 2,
    ]
    assert extract_main_text(wrap_in_tags(blocks, "div")) == article_text


@pytest.mark.parametrize("wrapper", ["body", "div", "main"])
@pytest.mark.parametrize("teaser_first", [False, True])
def test_prefers_long_article_over_adjacent_titled_teaser(wrapper, teaser_first):
    article_html = f"<div>{BODY_HTML}</div>"
    content_html = (
        TEASER_HTML + article_html if teaser_first else article_html + TEASER_HTML
    )
    for menu in ("", f"<ul>{NAV_LINKS_HTML}</ul>"):
        assert extract_main_text(
            f"{menu}<{wrapper}>{content_html}</{wrapper}>"
        ) == "\n\n".join(PARAGRAPHS)


def test_keeps_single_paragraph_article_next_to_teaser():
    article_text = make_sentences(7, 20)
    assert article_text in extract_main_text(
        f"{TEASER_HTML}<div><p>{article_text}</p></div>"
    )


def test_prefers_titled_article_over_longer_unlabeled_comments():
    assert (
        extract_main_text(
            f"<article><h1>{TITLE}</h1>{BODY_HTML}</article><div>{SHORT_COMMENTS_HTML * 12}</div>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t b&nbsp;c </p><p></p><p>&lt;d&gt; &amp;amp; &#233;&#x1F642;",
            "a b c\n\n<d> &amp; é🙂",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> stays<br>here<!-- not --></p>",
            "unbroken link stays here",
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>next</article><footer>f",
            "T\n\nopen\n\nnext",
        ),
        (
            "<article>lead<ul><li>one<li>two</ul>tail<p hidden>no</article>",
            "lead\n\none\n\ntwo\n\ntail",
        ),
        (
            "<article><p>See <a href=x>the whole long report</a>.<p>More.</article>",
            "See the whole long report.\n\nMore.",
        ),
        ("<nav><a href=x>Home</a></nav><footer>Imprint</footer>", ""),
        ("just text", "just text"),
        (
            "<p>one</br>two <a href=x hidden>no</a><b style='display:none'>no</b>",
            "one two",
        ),
        (
            "<p>kept <span class=ad>buy</span> <span class=comment># code</span>",
            "kept # code",
        ),
        ("<div>one <a class=sponsored><div>buy</div> now</a> two</div>", "one two"),
        (
            "<article><p>a<span hidden>no</p><p>b<i hidden>no<p>c</article>",
            "a\n\nb\n\nc",
        ),
        (
            "<div><h1>Comments</h1><p>An essay on them.</div>",
            "Comments\n\nAn essay on them.",
        ),
        ("</div></p><p>stray ends<![odd[ x ]]><p", "stray ends"),
    ],
)
def test_handles_block_elements_whitespace_and_entities(html, text):
    assert extract_main_text(html) == text


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>many words here</p>" * 20_000
    pages = [None, "", "<div>" * 5000 + "deep", long_page, "<p>same", "<p>same"]
    df = spark.createDataFrame(
        [(page, "clash") for page in pages], "html string, text string"
    )
    texts = [row.text for row in df.withColumn("text", main_text("html")).collect()]
    assert texts == [
        "",
        "",
        "deep",
        "\n\n".join(["many words here"] * 20_000),
        "same",
        "same",
    ]
    assert df.limit(0).select(main_text("html")).collect() == []
