"""Tests for article extraction. The sites and their malformed markup are synthetic."""

import html
import random
from functools import reduce

import pytest

from meritgrid.llm import wrappers
from meritgrid.llm.main_text import (
    extract_article_text,
    extract_main_text,
    infer_wrappers,
)
from meritgrid.llm.page_layout import parse_layout
from meritgrid.llm.wrappers import Term
from tests.llm.corpus import PAGE_SCHEMA, collect_by_id, generate_text, make_df

SITE_TEMPLATES = {
    "semantic.example": """<!DOCTYPE html><html><head><title>{title}</title><script>var p = "</p>";</script></head>
        <body><header><h1>The site</h1></header><nav>{menu}</nav><!-- <p>old</p> --><div class="ad">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="share-box">{noise}</div>
        <section id="comments"><article><p>{noise}</p></article></section></article><aside>{noise}</aside></main>
        <form><p>{noise}</p><button>Send</button></form><footer>&copy; {noise}</footer>""",
    "named.example": """<div id="page" class="with-sidebar"><div class="cookieNotice">{noise}</div><div>{menu}</div>
        <div class="post post-17"><h1>{title}</h1><div class="entry">{body}</div>
        <div class="x">Tell a friend</div></div><div class="sidebar"><h2>More</h2><p>{noise}</p></div>
        <div class="comment-list"><p>{noise}{noise}</div></div>""",
    "nameless.example": """<div><h1>The site</h1></div><div>{menu}</div><table><tr><td><p>We sell nothing, and we say so
        on every single page of this site, at great length.</td><td><h1>{title}</h1>{body}</td></table>
        <div>Written by the people of the site.</div>""",
    "cryptic.example": """<header><h1>The site</h1></header><div class="k"><div class="q"><header><h1>{title}</h1>
        </header><div class="z">{body}</div></div><div class="w"><div class="v"><p>{noise}<p>{noise}</div>
        <div class="v"><p>{noise}<p>{noise}</div></div></div><div class="y">{noise}</div>""",
}


def page(number, host):
    rng = random.Random(number)
    title = generate_text(4, number)
    paragraphs = [
        f"{generate_text(rng.randrange(20, 80), rng.random())} <&> é"
        for _ in range(rng.randrange(2, 7))
    ]
    styles = [
        "<p>{}</p>",
        "<p>{}",
        "<P>\n <b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    fragments = (
        html.escape(text).replace(" ", ' <a href="/?a>b"></a>\t', 1)
        for text in paragraphs
    )
    body = "".join(
        style.format(text)
        for style, text in zip([*styles[:2], *rng.choices(styles, k=5)], fragments)
    )
    menu = "<ul>" + "".join(
        f'<li><a href="/">{word}</a>'
        for word in generate_text(rng.randrange(2, 9), -number).split()
    )
    markup = SITE_TEMPLATES[host].format(
        title=title,
        body=body,
        menu=f"{menu}</ul>",
        noise=generate_text(40, rng.random()),
    )
    return (number, f"https://{host}/{number}", markup), "\n".join([title, *paragraphs])


def induce_wrapper(*pages):
    return reduce(Term.absorb, (parse_layout(markup)[0] for markup in pages))


def test_extracts_exact_article_text_for_all_site_templates(spark):
    hosts = ["semantic.example"] * 110 + list(SITE_TEMPLATES) * 20
    records, expected = zip(*map(page, range(1, 191), hosts))
    pages_df = make_df(spark, PAGE_SCHEMA, records)
    assert collect_by_id(extract_main_text(pages_df), "text") == dict(
        enumerate(expected, start=1)
    )

    wrappers_df = infer_wrappers(pages_df)
    assert collect_by_id(wrappers_df, "wrapper") == collect_by_id(
        infer_wrappers(pages_df.repartition(5)), "wrapper"
    )
    unseen_page, text = page(999, "nameless.example")
    assert collect_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, [unseen_page]), wrappers_df),
        "text",
    ) == {999: text}


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "<h1 #>?<p #>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "<div># #>+"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl (<dt #><dd #>)*>",
        ),
        (
            ["<ul><li>a<li>b</ul><p>c", "<h2>d</h2><ul><li>e</ul>"],
            "<h2 #>?<ul <li #>+><p #>?",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_terms(pages, expression):
    assert (
        str(Term.from_json(induce_wrapper(*pages).to_json())) == f"<page {expression}>"
    )


def test_alignment_with_trimmed_wrapper_preserves_all_text_blocks(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_TERMS", 60)
    rng = random.Random(5)
    tags = ["p", "div", "h2", "ul", "li", "td", "pre", "br"]
    tokens = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + ["text"] * 9
    pages = ["".join(rng.choices(tokens, k=40)) for _ in range(300)]
    wrapper = reduce(
        lambda acc, markup: acc.absorb(parse_layout(markup)[0]).trimmed(),
        pages,
        Term("page"),
    )
    assert len(list(wrapper.walk())) <= 60
    for markup in pages:
        layout, blocks = parse_layout(markup)
        aligned = Term.from_json(wrapper.to_json()).absorb(layout)
        assert sorted(
            index for term in aligned.walk() for index in term.blocks
        ) == list(range(len(blocks)))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("1 < 2 &amp;amp; 3&#x20AC;&#233; <i>wo</i>rd", "1 < 2 &amp; 3€é word"),
        ("<p>kept<script>never closed <p>code", "kept"),
        ("<p>kept<!-- never closed <p>remark", "kept"),
        (
            "<p>one<br>two</span></div><svg/> three<p hidden>four<p style='display: none'>five<p",
            "one\ntwo\nthree",
        ),
        (
            "<section><h1>a</h1><p>b<p>c</section><section><h2>d</h2><p>e</section>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        (
            "<p>a<span hidden>b<span>c</span>d</span> e<label>f</label><p>g<span class=ad>h<p>i",
            "a e\ng\ni",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<article><h1>a</h1><p>b<h2>2 Comments</h2><h3>c</h3><p>d<h2>e</h2><p>f</article>",
            "a\nb\ne\nf",
        ),
        (
            "<article><h1>Comments</h1><h4><a href=#c>2 comments</a></h4><p>a</article>",
            "Comments\na",
        ),
        (
            "<article><h2>Related work</h2><p>© is a sign<td>Comments</article>",
            "Related work\n© is a sign\nComments",
        ),
        ("<div><p>Advertisement<p>a<p>b</div>", "a\nb"),
        pytest.param("<p>a<h2>" + "Comments<br>" * 5000, "a", id="many captions"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<h2>a</h2><p>b</p>" * 20_000, "\n".join("ab" * 20_000), id="long"
        ),
    ],
)
def test_extracts_text_without_wrapper(markup, text):
    assert extract_article_text(markup, None) == text


def test_handles_duplicates_nulls_and_empty_input(spark):
    (_, url, markup), text = page(1, "semantic.example")
    records = [
        *[(page_id, url, markup) for page_id in (1, 1, 2, 3, 4, None)],
        (5, None, markup),
        (6, url),
        (7, "?", ""),
    ]
    extracted_df = extract_main_text(make_df(spark, PAGE_SCHEMA, records))
    assert collect_by_id(extracted_df, "text") == {
        **dict.fromkeys(range(1, 6), text),
        6: "",
        7: "",
    }
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "advert", ["", "<div class=ad>Offer {}</div>"], ids=["exact", "with other adverts"]
)
def test_heavily_duplicated_article_is_not_treated_as_boilerplate(spark, advert):
    def make_markup(number, extra_html=""):
        return f"<article><h1>T{number}</h1><p>{generate_text(60, number)}</p>{extra_html}<div>Tell a friend</div></article>"

    duplicates = [
        make_markup(0, "<ul><li>own list</li></ul>") + advert.format(i)
        for i in range(200)
    ]
    pages = [*duplicates, *map(make_markup, range(1, 6))]
    expected = [f"T0\n{generate_text(60, 0)}\nown list"] * 200 + [
        f"T{i}\n{generate_text(60, i)}" for i in range(1, 6)
    ]
    records = [
        (page_id, f"https://copies.example/{page_id}", markup)
        for page_id, markup in enumerate(pages)
    ]
    assert collect_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, records)), "text"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize(
    ("box", "target", "lengths"),
    [
        ("article", "#part", (5, 8, 3)),
        ("main", "#part", (5, 8, 3)),
        ("article", "/elsewhere", (150, 4, 90)),
    ],
)
def test_sections_with_linked_headings_are_not_classified_as_teasers(
    box, target, lengths
):
    pages = {}
    for page_id in range(4):
        sections = [
            (generate_text(2, f"{page_id} {length}"), generate_text(length, page_id))
            for length in lengths
        ]
        body = "".join(
            f'<section><h2><a href="{target}">{heading}</a></h2><p>{text}</section>'
            for heading, text in sections
        )
        lines = [
            f"T{page_id}",
            f"intro {page_id}",
            *(line for section in sections for line in section),
        ]
        pages[f"<{box}><h1>T{page_id}</h1><p>intro {page_id}</p>{body}</{box}>"] = (
            "\n".join(lines)
        )
    for wrapper in (None, induce_wrapper(*pages).to_json()):
        assert {
            markup: extract_article_text(markup, wrapper) for markup in pages
        } == pages


def test_keeps_content_links_and_drops_navigation():
    template = """<a href="#top">Skip to content</a><article><div><a href=/>Home</a> <a href=/s>Shelf {0}</a></div>
        <h1>T{0}</h1><p>See <a href=/a>the whole report {0}</a></p><ul><li><a href=/b>Source {0}</a></ul>
        <h3>Related</h3><ol><li><a href=/c>Other {0}</a></ol><div class=share><p><a href=/d>Post {0}</a></div>"""
    pages = {
        template.format(i): f"T{i}\nSee the whole report {i}\nSource {i}"
        for i in range(4)
    }
    for wrapper in (None, induce_wrapper(*pages).to_json()):
        assert {
            markup: extract_article_text(markup, wrapper) for markup in pages
        } == pages


@pytest.mark.parametrize("depth", [78, 79, 80, 100, 5000])
def test_matches_end_tags_and_drops_boilerplate_in_deeply_nested_html(depth):
    inner_html = "<p>b</p><nav>menu</nav><div class=comments><div><p>remark</div>more</div><p>c</p><h2>Comments</h2><p>reply"
    markup = f"<div><article><h1>a</h1>{'<div>' * depth}{inner_html}{'</div>' * depth}<p>d</p></article></div><p>outside"
    for wrapper in (None, induce_wrapper(markup).to_json()):
        assert extract_article_text(markup, wrapper) == "a\nb\nc\nd"
