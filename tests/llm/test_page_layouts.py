"""Tests for article extraction across page layouts, each covering a different edge case. All test data is synthetic."""

import random
from functools import reduce

import pytest

from meritgrid.llm.main_text import extract_article_text
from meritgrid.llm.page_layout import parse_layout
from tests.llm.corpus import generate_text

LAYOUTS = {
    "all inside a form": """<form id=page><div>{menu}</div><div class=text><h1>{title}</h1>{body}</div>
        <div class=footer>{noise}</div></form>""",
    "title below the site's": """<div class=a><h1>The site</h1></div><div class=b>{menu}</div><div class=c><div class=d>
        <h2>{title}</h2>{body}</div><div class=e><h3>Comments</h3>{comments}</div></div><div class=f>{noise}</div>""",
    "styling class": '<nav>{menu}</nav><main><h1>{title}</h1><div class="prose overflow-hidden">{body}</div></main>',
    "describing class": '<article><h1>{title}</h1><div class="long-form ad-free">{body}</div></article>',
    "class of the page's shape": """<div class="layout has-sidebar"><div class=story><h2>{title}</h2>{body}</div>
        <div class=sidebar><p>{noise}</div></div>""",
    "run-together classes": """<div class=mainmenu>{menu}</div><div class=cookiebar>{noise}</div><div class=story>
        <h1>{title}</h1>{start}<div class=adslot>{noise}</div>{end}<div class=commentlist><p>{noise}</div></div>""",
    "labels for screen readers": '<main><h1>{title}</h1>{body}<div aria-label="Advertisement">{noise}</div></main>',
    "captioned comments": "<article><h1>{title}</h1>{body}<section><h2>3 Kommentare</h2>{comments}</section></article>",
    "bare comments": "<div class=m><h1>{title}</h1><div class=t>{body}</div><div class=z>{comments}</div></div>",
    "captioned advert": "<article><h1>{title}</h1>{start}<div class=x><div>Advertisement</div><p>{noise}</div>{end}",
    "advert inside a block": "<article><h1>{title}</h1>{start}<span class=ad>{noise}</span>{end}</article>",
    "title apart": """<div class=hero><h1>{title}</h1></div><div class=row><div class=wide>{body}</div>
        <div class=narrow>{teasers}</div></div><div class=end>{noise}</div>""",
    "links to read next": "<article><h1>{title}</h1>{body}<div class=more><h3>Read next</h3>{menu}</div></article>",
    "teasers in the article": "<article><h1>{title}</h1>{body}<div class=more>{teasers}</div></article>",
    "article in two boxes": """<div class=part><h1>{title}</h1>{start}</div><div class=ad>{noise}</div>
        <div class=part>{end}</div>""",
    "a box for each paragraph": "<div class=story><h1>{title}</h1>{boxed}</div><div class=o>{comments}</div>",
    "table with line breaks": "<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{teasers}<tr><td>&copy; {noise}",
    "no boxes": "<div>{menu}</div><h1>{title}</h1>{body}<div class=q>&copy; {noise}</div>",
}


def page(layout, seed):
    rng = random.Random(f"{layout} {seed}")

    def random_text(min_words, max_words):
        return generate_text(rng.randrange(min_words, max_words), rng.random())

    title = random_text(3, 8)
    paragraphs = [random_text(8, 90) for _ in range(rng.randrange(1, 8))]
    html_paragraphs = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    midpoint = (len(paragraphs) + 1) // 2
    comments = [
        f"<div class=i><div class=u>{random_text(1, 3)}</div><p>{random_text(8, 60)}</div>"
        for _ in range(1 + seed % 5)
    ]
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(html_paragraphs),
        start="".join(html_paragraphs[:midpoint]),
        end="".join(html_paragraphs[midpoint:]),
        boxed="".join(
            f"<div class=block>{paragraph}</div>" for paragraph in html_paragraphs
        ),
        lines="<br><br>".join(paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(1, 3)}</a>" for _ in range(5))
        + "</ul>",
        comments="".join(comments),
        teasers="".join(
            f"<article><h3><a href=/>{random_text(3, 7)}</a></h3><p>{random_text(8, 40)}</article>"
            for _ in range(3)
        ),
        noise=random_text(8, 40),
    )
    return markup, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "layouts",
    [*([name] for name in LAYOUTS), list(LAYOUTS)],
    ids=[*LAYOUTS, "all on one host"],
)
def test_extracts_exact_article_text_with_host_wrapper(layouts):
    pages, articles = zip(
        *(page(layout, seed) for seed in range(25) for layout in layouts)
    )
    wrapper = reduce(
        lambda acc, term: acc.absorb(term).trimmed(),
        (parse_layout(markup)[0] for markup in pages),
    )
    assert (
        tuple(extract_article_text(markup, wrapper.to_json()) for markup in pages)
        == articles
    )
