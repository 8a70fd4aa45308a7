"""Parse an HTML page into a well-nested token stream of block elements and text for wrapper alignment."""

import html
import re
from collections import Counter
from collections.abc import Iterable

import xxhash

from meritgrid.llm.furniture import (
    BOILERPLATE_CAPTION,
    COMMENTS_CAPTION,
    is_inline_boilerplate,
    has_boilerplate_token,
    extract_attribute_tokens,
)
from meritgrid.llm.wrappers import TEXT, Term, append_and_merge_repeats

# Layout alignment is recursive, so beyond this depth an element gets no node of its own if an ancestor of the same
# kind is also beyond it. Its text is still kept and its end tag is still matched.
MAX_DEPTH = 80
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Label of the synthetic node that wraps a boilerplate caption, such as "Advertisement".
CAPTIONED_LABEL = "aside.captioned"

# Non-semantic container tags, and all tags that start a text block.
_CONTAINER_TAGS = {"div", "section", "center", "table", "tbody", "tr", "td"}
_BLOCK_TAGS = (
    HEADINGS
    | _CONTAINER_TAGS
    | set(
        "address article aside blockquote br button caption dd details dialog dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main menu nav ol p pre summary tfoot th thead ul".split()
    )
)
# Tags that may be inline boilerplate, and tags whose entire text may be a caption.
_INLINE_TAGS = {"a", "ins", "label", "small", "span"}
_CAPTION_PARENT_TAGS = HEADINGS - {"h1"} | {"p", "div", "section"}
# Inside these tags, a same-page link counts as plain text. Elsewhere it is navigation, such as "Skip to content".
_ANCHOR_PARENT_TAGS = HEADINGS | {"article", "dt", "main", "section", "summary"}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Excludes a bare "#" (a JavaScript button) as well as "#/" and "#!" (client-side routes).
_FRAGMENT_HREF = re.compile(
    r"""(?<![\w-])href\s*=\s*["']?\s*#[^\s"'/!]""", re.IGNORECASE
)


def tag_of(term: Term) -> str:
    """Return a term's HTML tag name."""
    return term.label.partition(">")[0].partition(".")[0]


class _OpenElementStack:
    """Stack of currently open elements. An element without its own node shares its parent's term."""

    def __init__(self):
        self.names, self.terms = [""], [Term("page")]
        self.counts, self.deep_kinds = Counter(), {}

    def open(self, tag: str, attributes: str) -> None:
        while (
            self.names[-1] == "p"
            and tag != "button"
            or self.names[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close_last()
        # A captioned section ends at the next heading of the same or a higher rank.
        if (
            tag in HEADINGS
            and self.terms[-1].label == CAPTIONED_LABEL
            and f"under {tag}" <= self.names[-1]
        ):
            self.close_last()
        tokens = extract_attribute_tokens(attributes) if attributes else []
        self.insert(len(self.names), tag, Term(".".join([tag, *tokens])))

    def insert(self, depth: int, tag: str, term: Term) -> None:
        """Open an element at ``depth``. Its kind is its tag plus whether its label has a boilerplate token."""
        if depth > MAX_DEPTH:
            kind = tag, has_boilerplate_token(term.label.split("."))
            if kind in self.deep_kinds.values():
                term = self.terms[depth - 1]
            else:
                self.deep_kinds[term] = kind
        self.names.insert(depth, tag)
        self.terms.insert(depth, term)
        self.counts[tag] += 1

    def is_inside(self, tags: Iterable[str]) -> bool:
        return any(map(self.counts.get, tags))

    def add(self, slot: Term, block: str, has_anchor: bool) -> None:
        """Append a block's slot to the innermost element. A comments heading opens a node that wraps its section."""
        tag = self.names[-1]
        is_subheading = tag in HEADINGS and tag != "h1" and not has_anchor
        if (
            is_subheading
            and self.terms[-1] is not self.terms[-2]
            and COMMENTS_CAPTION.fullmatch(block)
        ):
            self.insert(len(self.names) - 1, f"under {tag}", Term(CAPTIONED_LABEL))
        elif (
            tag in _CAPTION_PARENT_TAGS
            and BOILERPLATE_CAPTION.fullmatch(block)
            or tag in _CONTAINER_TAGS
            and block.startswith("©")
        ):
            slot = Term(CAPTIONED_LABEL, [slot])
        append_and_merge_repeats(self.terms[-1].inner, slot)

    def close(self, tag: str) -> None:
        if self.counts[tag]:
            while self.close_last() != tag:
                pass

    def close_last(self) -> str:
        """Close the innermost element and return its tag. Elements without text are omitted from the layout."""
        tag, term = self.names.pop(), self.terms.pop()
        self.counts[tag] -= 1
        if term is self.terms[-1]:
            return tag
        self.deep_kinds.pop(term, None)
        if self.is_inside(["article"]):
            term.longest = sum(node.characters for node in term.walk())
        if term.inner and term.label in _CONTAINER_TAGS:
            # Identify anonymous containers by their first child. Their repeats are only detected by comparing pages.
            term.label += ">" + term.inner[0].label.strip("(").split()[0]
            self.terms[-1].inner.append(term)
        elif term.inner:
            append_and_merge_repeats(self.terms[-1].inner, term)
        return tag


def parse_layout(page: str, weight: int = 1) -> tuple[Term, list[str]]:
    """Return a page's layout, counted as ``weight`` pages, and its unescaped, whitespace-normalised blocks in order.

    Missing end tags are inferred and unmatched ones are ignored. Scripts, styles and comments yield no text, even if
    unclosed. Inline boilerplate is skipped up to its end tag, or to the end of the block if it has none.
    """
    stack, blocks = _OpenElementStack(), []
    first_text, *parts = _MARKUP.split(page)
    text_parts = [first_text] if first_text else []
    link_chars = 0
    in_link = False
    skipped_tags = []
    has_anchor = in_anchor = False
    tokens = zip(
        [*parts[1::5], ""], [*parts[2::5], "br"], [*parts[3::5], ""], [*parts[4::5], ""]
    )
    for is_end_tag, tag, attributes, text_after in tokens:
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            if text_parts and (
                block := " ".join("".join(map(html.unescape, text_parts)).split())
            ):
                slot = Term(
                    TEXT,
                    characters=len(block),
                    linked=min(link_chars, len(block)),
                    blocks=[len(blocks)],
                )
                stack.add(slot, block, has_anchor)
                blocks.append(block)
            text_parts = []
            link_chars = 0
            has_anchor = False
            skipped_tags = []
            if is_end_tag:
                stack.close(tag)
                in_link = in_anchor = False
            elif tag not in ("br", "hr"):
                stack.open(tag, attributes)
        elif tag in skipped_tags:
            skipped_tags = skipped_tags[1:] if is_end_tag else [*skipped_tags, tag]
        elif (
            tag in _INLINE_TAGS
            and not is_end_tag
            and not skipped_tags
            and is_inline_boilerplate(tag, attributes)
        ):
            skipped_tags = [tag]
        elif tag == "a":
            in_anchor = not is_end_tag and "href" in attributes.lower()
            in_link = in_anchor and not (
                _FRAGMENT_HREF.search(attributes)
                and stack.is_inside(_ANCHOR_PARENT_TAGS)
            )
        if text_after and not skipped_tags:
            text_parts.append(text_after)
            link_chars += in_link * len(text_after)
            has_anchor |= in_anchor
    while len(stack.terms) > 1:
        stack.close_last()
    for term in stack.terms[0].walk():
        term.pages = weight
        if term.blocks:
            term.constant = xxhash.xxh3_64_intdigest(
                "\n".join([blocks[index] for index in term.blocks]).encode()
            )
    return stack.terms[0], blocks
