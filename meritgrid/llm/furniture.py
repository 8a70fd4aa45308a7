"""Tags, attributes and captions that identify page boilerplate: menus, adverts, notices, forms and comments."""

import re

# HTML tags, and tokens in a class, id, role or label, that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav"}
BOILERPLATE_WORDS = set(
    "alert banner complementary consent contentinfo copyright disclaimer discussion foot form gdpr hidden login modal "
    "nav navbar navigation notice pagination popup promo related replies reply share sharing side signup social "
    "subscribe toolbar topbar widget".split()
)
HEADER_WORDS = {"header", "masthead"}
# These stems also indicate boilerplate inside compound words, such as "adslot" or "commentlist".
_AD_STEMS = re.compile(
    r"\bads?(?:\b|banner|block|box|by|slot|unit|wrap)|advert|sponsor"
)
_BOILERPLATE_STEMS = re.compile(
    rf"breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar|{_AD_STEMS.pattern}"
)

# Whole-block captions, in English, German, French or Spanish, that introduce reader comments or other boilerplate.
COMMENTS_CAPTION = re.compile(
    r"(?:(?:\d+ |no |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
BOILERPLATE_CAPTION = re.compile(
    r"(?:advertisement|anzeige|werbung|publicité|publicidad|sponsored(?: content| links)?|read (?:more|next)"
    rf"|related(?: articles| links| posts| stories)?|share this(?: article| post)?):?|{COMMENTS_CAPTION.pattern}",
    re.IGNORECASE,
)

_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, such as "has-sidebar", describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|with|without|no|category|tag|overflow)[-_A-Z].*|.*[-_]free|(?:long|short)[-_]form"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A longer aria-label is likely to be the article's title.
_MAX_LABEL_WORDS = 2


def extract_attribute_tokens(attributes: str) -> list[str]:
    """Return lowercase tokens from a tag's identifying attributes, dropping numbers because they vary between pages."""
    tokens = []
    for attribute, raw_value in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), raw_value.strip("\"'")
        if (
            attribute in ("class", "id", "role")
            or attribute == "aria-label"
            and len(value.split()) <= _MAX_LABEL_WORDS
        ):
            tokens += _NAME_PART.findall(
                " ".join(
                    name
                    for name in value.split()
                    if not _MODIFIER_CLASS.fullmatch(name)
                )
            )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            tokens.append("hidden")
    return [token.lower() for token in tokens]


def has_boilerplate_token(tokens: list[str]) -> bool:
    """Return whether any token from ``extract_attribute_tokens`` indicates boilerplate."""
    return not BOILERPLATE_WORDS.isdisjoint(tokens) or bool(
        _BOILERPLATE_STEMS.search(" ".join(tokens))
    )


def is_inline_boilerplate(tag_name: str, attributes: str) -> bool:
    """Return whether an inline element is a form label, hidden, or an advert.

    Other boilerplate tokens are unreliable inline: a ``<span class="comment">`` is usually part of a code sample.
    """
    tokens = extract_attribute_tokens(attributes)
    return (
        tag_name == "label"
        or "hidden" in tokens
        or bool(_AD_STEMS.search(" ".join(tokens)))
    )
