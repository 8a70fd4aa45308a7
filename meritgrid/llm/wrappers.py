"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

Follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A single page is the initial wrapper, which is generalised
by aligning it with other pages. A text mismatch becomes a variable slot. On a tag mismatch, the unmatched part becomes
a repeated group if it matches the preceding terms, and an optional one otherwise.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Self

TEXT = "#"
LONGEST_GROUP = 3
MAX_TERMS = 2_000


@dataclass(eq=False)
class Term:
    """A wrapper tree node: an element with child terms, a group of sibling terms, or a text slot.

    ``pages`` counts the pages the term was seen on. A slot tracks its total ``characters`` and ``linked`` characters,
    and stores a hash of its text in ``constant`` while that text is identical on all pages. ``blocks`` lists the slot's
    text blocks on the current page. For an element inside an article, ``longest`` is the character count of its longest
    occurrence on that page.
    """

    label: str
    inner: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    characters: int = 0
    linked: int = 0
    constant: int | None = None
    blocks: list[int] = field(default_factory=list)
    longest: int = 0

    def __str__(self) -> str:
        children = "".join(map(str, self.inner))
        body = (
            f"({children})"
            if self.is_group
            else TEXT if self.label == TEXT else f"<{self.label} {children}>"
        )
        return body + (
            "*"
            if self.optional and self.repeated
            else "?" * self.optional + "+" * self.repeated
        )

    @property
    def is_group(self) -> bool:
        """Whether this term is a group of siblings rather than an element or a slot."""
        return self.label.startswith("(")

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants, depth first."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.inner

    def absorb(self, other: "Term") -> Self:
        """Merge ``other``, which must have the same label, into this term so that it matches both patterns."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages += other.pages
        self.longest = max(self.longest, other.longest)
        if self.label == TEXT:
            self.characters += other.characters
            self.linked += other.linked
            self.constant = self.constant if self.constant == other.constant else None
            self.blocks += other.blocks
        elif _labels(self.inner) == _labels(other.inner):
            for child, other_child in zip(self.inner, other.inner):
                child.absorb(other_child)
        else:
            self.inner = _align(self.inner, other.inner)
        return self

    def trimmed(self) -> Self:
        """Prune the least frequent optional terms in place until at most ``MAX_TERMS``, or only required terms, remain.

        Pruning loses no text: each page is aligned with its wrapper before extraction, which restores the page's terms.
        """
        min_pages = 2
        while len(terms := list(self.walk())) > MAX_TERMS and any(
            term.optional for term in terms
        ):
            for term in terms:
                term.inner = [
                    child
                    for child in term.inner
                    if not child.optional or child.pages >= min_pages
                ]
            min_pages *= 2
        return self

    def to_json(self) -> str:
        """Serialise the term to JSON, excluding per-page state such as ``blocks``."""

        def serialise(term: Term) -> list:
            stats = term.pages, term.characters, term.linked, term.constant
            return [
                term.label,
                [serialise(child) for child in term.inner],
                term.optional,
                term.repeated,
                *stats,
            ]

        return json.dumps(serialise(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a term from the output of ``to_json``."""

        def deserialise(label: str, children: list, *rest) -> Self:
            return cls(label, [deserialise(*child) for child in children], *rest)

        return deserialise(*json.loads(text))


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _merge_repetition(first: Term, repetition: Term) -> None:
    optional = first.optional and repetition.optional
    first.absorb(repetition).optional = optional


def append_and_merge_repeats(terms: list[Term], term: Term) -> None:
    """Append a term. If the trailing terms then repeat the preceding ones, merge them into a repeated term or group."""
    if terms and terms[-1].label == term.label:
        _merge_repetition(terms[-1], term)
        terms[-1].repeated = True
        return
    terms.append(term)
    for length in range(2, min(LONGEST_GROUP + 1, len(terms))):
        tail = terms[-length:]
        label = f"({' '.join(_labels(tail))})"
        if label.count("(") > 1:
            return
        if _labels(terms[-2 * length : -length]) == _labels(tail):
            terms[-2 * length : -length] = [
                Term(label, terms[-2 * length : -length], repeated=True)
            ]
        if (group := terms[-length - 1]).label == label and _labels(
            group.inner
        ) == _labels(tail):
            for first, repetition in zip(group.inner, tail):
                _merge_repetition(first, repetition)
            del terms[-length:]
            return


def _align(left: list[Term], right: list[Term]) -> list[Term]:
    """Align two term sequences into one that matches both.

    On a mismatch, the term with no later match on the other side becomes optional.
    """
    left, right, merged = left[::-1], right[::-1], []
    left_remaining = Counter(_labels(left))
    right_remaining = Counter(_labels(right))
    while left or right:
        if left and right and left[-1].label == right[-1].label:
            merged.append(left.pop().absorb(right.pop()))
            left_remaining[merged[-1].label] -= 1
            right_remaining[merged[-1].label] -= 1
            continue
        if left and right and not left_remaining[right[-1].label]:
            take_left = not right_remaining[left[-1].label] and not right[-1].is_group
        else:
            take_left = bool(left) and (
                not right_remaining[left[-1].label] or left[-1].optional
            )
        unmatched = (left if take_left else right).pop()
        (left_remaining if take_left else right_remaining)[unmatched.label] -= 1
        unmatched.optional = True
        append_and_merge_repeats(merged, unmatched)
    return merged
