"""Extract article text from web pages using a wrapper inferred from all pages of the same host.

A wrapper records which slots of a site's template are constant, which are link-dense, which repeat as records, and
which hold most of the variable text. Combined with hints in the element markup (see ``furniture``), this separates
the article from boilerplate.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    Workspace,
    salted_lookup_join,
    deduplicate_by_key,
    materialize,
)
from meritgrid.llm.furniture import (
    BOILERPLATE_TAGS,
    HEADER_WORDS,
    has_boilerplate_token,
)
from meritgrid.llm.page_layout import CAPTIONED_LABEL, HEADINGS, parse_layout, tag_of
from meritgrid.llm.words import split_batches
from meritgrid.llm.wrappers import TEXT, Term

# Text counts as template text when it fills the same slot on at least this many pages, and on nearly all similar ones.
MIN_TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.9
MENU_LINK_SHARE = 0.7
# The title's container is treated as the article if it has paragraphs and at least this share of the page's content.
TITLED_SHARE = 0.25
# Otherwise, the search descends into any container that holds at least this share of its parent's content.
DOMINANT_SHARE = 0.75
# A record's first field is a byline if it has less than this share of the record's text.
BYLINE_SHARE = 0.3
# A teaser is a headline plus a summary of about 55 words. Longer containers inside an article count as content.
MAX_TEASER_CHARACTERS = 400

_RECORD_TAGS = {"article", "div", "li", "section"}
_PROSE_TAGS = HEADINGS | {TEXT, "p", "ul", "ol", "dl", "pre", "blockquote", "figure"}

_WRAPPER_SCHEMA = "host STRING, stripe LONG, wrapper STRING"


def _is_boilerplate(term: Term, in_article: bool) -> bool:
    tag, *tokens = term.label.partition(">")[0].split(".")
    if tag in BOILERPLATE_TAGS:
        return True
    if has_boilerplate_token([tag, *tokens]):
        return not _wraps_article(term)
    if tag == "div" and any(
        node.label == CAPTIONED_LABEL and not node.optional
        for node in _leading_terms(term)
    ):
        return not any(
            node.repeated or tag_of(node) in HEADINGS
            for node in term.walk()
            if node is not term
        )
    if HEADER_WORDS & {tag, *tokens} and not in_article:
        # A title that varies across pages indicates an article header rather than the site header.
        return not _wraps_article(term) and all(
            slot.constant is not None for slot in _title_slots(term)
        )
    return False


def _leading_terms(term: Term) -> list[Term]:
    """Return the descendants on the path from a container to its first text."""
    return [term.inner[0], *_leading_terms(term.inner[0])] if term.inner else []


def _is_link_dense(slot: Term) -> bool:
    return slot.linked >= MENU_LINK_SHARE * slot.characters


def _is_record(container: Term, in_article: bool) -> bool:
    """Check whether a repeated container is a teaser (starts with a link) or a comment (starts with a byline).

    Article sections also repeat, but they start with prose or have their own headings.
    """
    if (
        tag_of(container) not in _RECORD_TAGS
        or not container.inner
        or _title_slots(container)
    ):
        return False
    *ancestors, first_leaf = leading_path = _leading_terms(container)
    slots = [node for node in container.walk() if node.label == TEXT]
    headings = [
        slot
        for node in container.walk()
        if tag_of(node) in HEADINGS
        for slot in node.inner
        if slot.label == TEXT
    ]
    has_fixed_start = first_leaf.label == TEXT and not any(
        node.optional for node in leading_path
    )
    if not has_fixed_start or len(slots) < 2 or not all(map(_is_link_dense, headings)):
        return False
    is_prose = any(tag_of(node) in _PROSE_TAGS for node in ancestors)
    is_byline = not is_prose and first_leaf.characters < BYLINE_SHARE * sum(
        slot.characters for slot in slots
    )
    return bool(ancestors or tag_of(container) != "li") and (
        _is_link_dense(first_leaf) or is_byline and not in_article
    )


def _find_records(siblings: list[Term], in_article: bool) -> set[Term]:
    """Find teasers and comments among siblings. In an article, one long sibling marks all with its label as sections."""
    label_counts = Counter(node.label for node in siblings)
    records = [
        node
        for node in siblings
        if (node.repeated or label_counts[node.label] > 1)
        and _is_record(node, in_article)
    ]
    section_labels = {
        node.label
        for node in siblings
        if in_article and node.longest > MAX_TEASER_CHARACTERS
    }
    return {node for node in records if node.label not in section_labels}


def _is_caption(term: Term) -> bool:
    """Check whether an element's only content on this page is a boilerplate caption, such as "Read next"."""
    populated_labels = (
        child.label for child in term.inner if any(slot.blocks for slot in child.walk())
    )
    return any(child.label == CAPTIONED_LABEL for child in term.inner) and set(
        populated_labels
    ) == {CAPTIONED_LABEL}


def _title_slots(term: Term) -> list[Term]:
    return [
        slot
        for node in term.walk()
        if tag_of(node) == "h1"
        for slot in node.walk()
        if slot.label == TEXT
    ]


def _wraps_article(term: Term) -> bool:
    """Check whether a container holds an article regardless of its label, e.g. ``<div class="with-sidebar">``."""
    tag_repeats = [(tag_of(node), node.repeated) for node in term.walk()]
    tags = {tag for tag, _ in tag_repeats}
    return (
        "main" in tags
        or "h1" in tags
        and ("article" in tags or ("p", True) in tag_repeats)
    )


def _content_slots(
    term: Term, enclosing_tags: frozenset[str] = frozenset(), keep_links: bool = False
) -> Iterator[tuple[Term, bool]]:
    """Yield ``(slot, is_article_heading)`` for each slot this page fills, excluding boilerplate, menus and records.

    ``keep_links`` retains links in an article that has its own title or text, unless a caption marks them as boilerplate.
    """
    in_article = "article" in enclosing_tags or "main" in enclosing_tags
    in_heading = not enclosing_tags.isdisjoint(HEADINGS)
    if term.label == TEXT:
        if term.blocks and (in_heading or keep_links or not _is_link_dense(term)):
            yield term, in_article and in_heading
    elif term.is_group or not _is_boilerplate(term, in_article):
        enclosing_tags = enclosing_tags | {tag_of(term)}
        if tag_of(term) == "article":
            keep_links = any(
                tag_of(node) == "h1" or node.label == TEXT and not _is_link_dense(node)
                for node in term.walk()
            )
        # A short div of bare links outside any prose element is a menu, even within an article.
        is_bare_div = (
            tag_of(term) == "div"
            and enclosing_tags.isdisjoint(_PROSE_TAGS)
            and term.longest <= MAX_TEASER_CHARACTERS
        )
        records = _find_records(term.inner, "article" in enclosing_tags)
        after_caption = False
        for i, child in enumerate(term.inner):
            keep_child_links = (
                keep_links
                and not after_caption
                and not (is_bare_div and child.label == TEXT)
            )
            slots = (
                []
                if child in records
                else list(_content_slots(child, enclosing_tags, keep_child_links))
            )
            after_caption = (
                after_caption
                and not slots
                or _is_caption(child)
                and (i == 0 or tag_of(child) in _PROSE_TAGS)
            )
            yield from slots


def _slot_weights(wrapper: Term) -> dict[Term, float]:
    """Return the typical length of each non-template content slot. Template detection requires distinct articles."""
    slots = dict(_content_slots(wrapper))
    weights = {slot: slot.characters / (slot.pages + 1) for slot in slots}
    if not slots or (body := max(weights, key=weights.get)).constant is not None:
        return weights
    min_pages = max(MIN_TEMPLATE_PAGES, TEMPLATE_SHARE * body.pages)
    template_slots = {
        slot
        for slot in slots
        if slot.constant is not None and slot.pages >= min_pages and not slots[slot]
    }
    return {
        slot: weight for slot, weight in weights.items() if slot not in template_slots
    }


def _find_article_container(wrapper: Term, weights: dict[Term, float]) -> Term:
    """Find the innermost container with the title and enough content, falling back to the one with nearly all content."""

    def weight(term: Term) -> float:
        return sum(weights.get(node, 0) for node in term.walk())

    def has_title(term: Term) -> bool:
        return any(slot in weights for slot in _title_slots(term))

    def is_related_sibling(term: Term, container: Term) -> bool:
        return (
            term.is_group
            or term.label == container.label
            or tag_of(term) in _PROSE_TAGS
            or has_title(term)
        )

    def has_prose(term: Term) -> bool:
        return any(
            node.inner and tag_of(node) in (*_PROSE_TAGS, "table") and weight(node)
            for node in term.walk()
        )

    def has_continuation(container: Term, parent: Term) -> bool:
        continuations = (
            term
            for term in parent.inner
            if term.label == container.label and not has_title(term)
        )
        return tag_of(container) == "section" or any(map(weight, continuations))

    total_weight = weight(wrapper)
    articles = [term for term in wrapper.walk() if tag_of(term) == "article"]
    if candidates := [
        term for term in articles if has_title(term) or 2 * weight(term) > total_weight
    ]:
        return max(candidates, key=weight)
    title_path = [wrapper]
    while titled_children := [term for term in title_path[-1].inner if has_title(term)]:
        title_path.append(max(titled_children, key=weight))
    for container, parent in pairwise(reversed(title_path)):
        has_paragraphs = any(
            node.repeated and weight(node) for node in container.walk()
        )
        if (
            has_paragraphs
            and weight(container) >= TITLED_SHARE * total_weight
            and not has_continuation(container, parent)
        ):
            return container
    region = wrapper
    while True:
        children = [child for child in region.inner if weight(child)]
        *siblings, container = sorted(children, key=weight)
        is_fragment = (
            container.is_group
            or tag_of(container) in _PROSE_TAGS
            or any(is_related_sibling(node, container) for node in siblings)
        )
        if is_fragment or weight(container) < DOMINANT_SHARE * weight(region):
            # Keep containers of bare text only if they lie between the article's title and its prose.
            indices = [
                i
                for i, child in enumerate(children)
                if is_related_sibling(child, container) or has_prose(child)
            ]
            return Term(
                region.label,
                (
                    children[indices[0] : indices[-1] + 1]
                    if has_prose(container)
                    else children
                ),
            )
        region = container


def extract_article_text(page: str, wrapper: str | None) -> str:
    """Extract one page's article text, first aligning it with its host's wrapper so that every text block has a slot."""
    layout, blocks = parse_layout(page, weight=0)
    aligned = Term.from_json(wrapper).absorb(layout) if wrapper else layout
    if not (weights := _slot_weights(aligned)):
        return ""
    block_indices = [
        i
        for slot in _find_article_container(aligned, weights).walk()
        if slot in weights
        for i in slot.blocks
    ]
    return "\n".join(blocks[i] for i in sorted(block_indices))


def _with_host(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages and add a ``host`` column. A page whose URL has no host gets a unique placeholder."""
    url_host = F.nullif(
        F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)),
        F.lit(""),
    )
    return deduplicate_by_key(
        pages_df.select("page_id", "url", "html"), "page_id", "html", "url"
    ).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
        F.coalesce(url_host, F.concat(F.lit("/"), "page_id")).alias("host"),
    )


def _compute_digest_and_layout(page: str) -> tuple[bytes, str]:
    """Return a digest of a page's titles and content, and its layout JSON. Duplicates match regardless of boilerplate."""
    layout, blocks = parse_layout(page)
    slots = [*_title_slots(layout), *dict(_content_slots(layout))]
    content = [blocks[i] for i in sorted({i for slot in slots for i in slot.blocks})]
    return (
        xxhash.xxh3_128_digest("\n".join(content or blocks).encode()),
        layout.to_json(),
    )


def _parse_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        digests, layouts = map(
            pa.array, zip(*map(_compute_digest_and_layout, batch["html"].to_pylist()))
        )
        yield batch.select(["host"]).append_column("digest", digests).append_column(
            "wrapper", layouts
        )


def _merge_wrapper_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers of consecutive rows with the same host and stripe, keeping only the accumulator in memory."""
    rows = (
        row
        for batch in split_batches(batches, "wrapper")
        for row in zip(*batch.to_pydict().values())
    )
    for (host, stripe), group in groupby(rows, itemgetter(0, 1)):
        terms = (Term.from_json(wrapper) for *_, wrapper in group)
        wrapper = reduce(lambda acc, term: acc.absorb(term).trimmed(), terms)
        yield pa.record_batch(
            {"host": [host], "stripe": [stripe], "wrapper": [wrapper.to_json()]}
        )


def _merge_wrappers(wrappers_df: DataFrame, order_col: str) -> DataFrame:
    sorted_df = wrappers_df.repartition("host", "stripe").sortWithinPartitions(
        "host", "stripe", order_col
    )
    return sorted_df.select("host", "stripe", "wrapper").mapInArrow(
        _merge_wrapper_batches, _WRAPPER_SCHEMA
    )


def _infer_host_wrappers(host_pages_df: DataFrame) -> DataFrame:
    layouts_df = host_pages_df.mapInArrow(
        _parse_layouts, "host STRING, digest BINARY, wrapper STRING"
    )
    with Workspace(host_pages_df.sparkSession) as workspace:
        deduped_df = workspace.keep(
            layouts_df.groupBy("host", "digest").agg(F.min("wrapper").alias("wrapper"))
        )
        stripe_counts_df = deduped_df.groupBy("host").agg(
            F.ceil(F.sqrt(F.count("*"))).alias("stripes")
        )
        joined_df = salted_lookup_join(
            deduped_df, stripe_counts_df, ["host"], ["digest"]
        )
        partial_df = _merge_wrappers(
            joined_df.withColumn("stripe", F.pmod(F.xxhash64("digest"), "stripes")),
            "digest",
        )
        by_host_df = partial_df.selectExpr(
            "host", "0L AS stripe", "wrapper", "stripe AS place"
        )
        return materialize(_merge_wrappers(by_host_df, "place").drop("stripe"))


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` from its distinct pages, serialized as JSON for ``Term.from_json``.

    To limit skew from large hosts, a host's n pages are merged within sqrt(n) hash stripes and then across stripes.
    Pages are deduplicated by titles and content so that duplicates cannot make their text look constant.
    """
    return _infer_host_wrappers(_with_host(pages_df))


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        texts = [
            extract_article_text(page.as_py(), wrapper.as_py())
            for page, wrapper in zip(batch["html"], batch["wrapper"])
        ]
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return each ``page_id`` with its ``url`` and the article ``text`` from its ``html``, one line per block.

    ``wrappers_df`` may come from an earlier ``infer_wrappers`` call; by default, wrappers are inferred from these pages.
    A page with an unknown or null host falls back to its own layout. Pages are never truncated, and one that is null,
    empty or has no article yields an empty string. Duplicate pages do not turn an article into template text. Rows
    with a null id are dropped, and the rest are deduplicated by id, keeping the greatest html.
    """
    host_pages_df = _with_host(pages_df)
    joined_df = salted_lookup_join(
        host_pages_df,
        _infer_host_wrappers(host_pages_df) if wrappers_df is None else wrappers_df,
        ["host"],
        ["page_id"],
        "left",
    )
    return joined_df.mapInArrow(
        _extract_article_batches, "page_id LONG, url STRING, text STRING"
    )
