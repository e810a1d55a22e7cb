"""Make repeated groups possessive when they never need to backtrack, so that the JVM can match them iteratively.

The JVM keeps a stack frame for each repetition of `(?:&nbsp;|\\s)*` solely to support backtracking. When backtracking
cannot produce a match, the possessive `*+` finds the same matches without keeping those frames. This holds if

- the rest of the pattern matches at any position, so the first attempt always succeeds;
- one character of lookahead determines every step, as in `"(?:[^"\\\\]|\\\\.)*"`; or
- each repetition starts with a negative lookahead for what follows the loop, as in `(?:(?!</p>).)*</p>`.
"""

import math
import string
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import regex

from crawlshelf.functions.pattern_tree import (
    ANY,
    ATOMIC,
    CAPTURE,
    LINE_ENDS,
    TEXT_END,
    Anchor,
    Alternation,
    Group,
    Node,
    CharClass,
    Repeat,
    Concatenation,
    iter_sequence,
    shortest,
)

CharClasses = frozenset[CharClass]

_ANY_CHAR_CLASSES = frozenset([ANY])
_LINE_FEED = frozenset([CharClass(r"\n", "\n", (r"\n",))])


def make_loops_possessive(node: Node, suffix: tuple[Node, ...] = ()) -> Node:
    """Return an equivalent tree with repeated groups made possessive where safe. `suffix` is what must match next."""
    match node:
        case CharClass() | Repeat(CharClass()):
            return node
        case Concatenation(parts):
            return Concatenation(
                tuple(
                    (
                        part
                        if isinstance(part, CharClass)
                        else make_loops_possessive(part, parts[index + 1 :] + suffix)
                    )
                    for index, part in enumerate(parts)
                )
            )
        case Alternation(parts):
            return Alternation(
                tuple(make_loops_possessive(part, suffix) for part in parts)
            )
        case Group(body, "(") | Repeat(body, 0, 1, "" | "?"):
            return replace(node, body=make_loops_possessive(body, suffix))
        case Group(body, "(?>" | "(?=" | "(?!"):
            return replace(node, body=make_loops_possessive(body))
        case Repeat(body, 0 | 1, math.inf, modifier) if shortest(body) and (
            modifier == "+" or _can_be_possessive(node, suffix)
        ):
            return replace(node, body=make_loops_possessive(body), manner="+")
    return node


def are_disjoint(left: CharClass, right: CharClass) -> bool:
    return not _overlap(frozenset([left]), frozenset([right]))


def matches_any_character(char_class: CharClass) -> bool:
    """Return True for `(?s).` and equivalent classes such as `[\\s\\S]`."""

    def matches_all(characters: str) -> bool:
        for pattern in char_class.written:
            characters = regex.sub(f"{pattern}+", "", characters)
        return not characters

    return char_class == ANY or (
        matches_all(string.printable) and matches_all(_all_characters())
    )


def _can_be_possessive(loop: Repeat, suffix: tuple[Node, ...]) -> bool:
    remaining = list(iter_sequence(Concatenation(suffix)))
    if not loop.manner and all(
        isinstance(part, Repeat) and not part.least for part in remaining
    ):
        return True
    match loop.body:
        case Concatenation((Group(lookahead, "(?!"), CharClass())) if (
            excluded := list(iter_sequence(lookahead))
        ) == remaining[: len(excluded)]:
            return True
    # If the next character determines when to stop, lazy and greedy quantifiers stop at the same position.
    return _is_deterministic(
        replace(loop, manner=""), _first_set(Concatenation(suffix), _ANY_CHAR_CLASSES)
    )


def _is_deterministic(node: Node, follow_set: CharClasses) -> bool:
    """Check that only the node's first candidate match can precede a character in `follow_set` or the end of input."""
    match node:
        case Concatenation(parts):
            for part in reversed(parts):
                if not _is_deterministic(part, follow_set):
                    return False
                follow_set = _first_set(part, follow_set)
        case Alternation(parts):
            first_sets = [_first_set(part, follow_set) for part in parts]
            all_disjoint = not any(
                _overlap(*pair) for pair in combinations(first_sets, 2)
            )
            return all_disjoint and all(
                shortest(part) and _is_deterministic(part, follow_set) for part in parts
            )
        case Repeat(body, min_count, max_count, ""):
            body_first_set = _first_set(body, _ANY_CHAR_CLASSES)
            has_unique_exit = min_count == max_count or not _overlap(
                body_first_set, follow_set
            )
            return (
                shortest(body) > 0
                and has_unique_exit
                and _is_deterministic(body, follow_set | body_first_set)
            )
        case Repeat(manner="?"):
            return False
        case Group(body, "("):
            return _is_deterministic(body, follow_set)
    return True


def _first_set(node: Node, follow_set: CharClasses) -> CharClasses:
    """Return a superset of the characters that can appear at the node's start, given those that can follow it."""
    match node:
        case CharClass():
            return frozenset([node])
        case Concatenation(parts):
            for part in reversed(parts):
                follow_set = _first_set(part, follow_set)
        case Alternation(parts):
            return frozenset().union(*(_first_set(part, follow_set) for part in parts))
        case Repeat(body, min_count):
            return _first_set(body, _ANY_CHAR_CLASSES) | (
                frozenset() if min_count else follow_set
            )
        case Group(body, opening) if opening in (CAPTURE, ATOMIC):
            return _first_set(body, follow_set)
        case Anchor(java) if java == TEXT_END:
            return frozenset()
        case Anchor(java) if java in LINE_ENDS:
            return _LINE_FEED
    return follow_set


def _overlap(left_classes: CharClasses, right_classes: CharClasses) -> bool:
    return any(
        _filter_matching_chars(
            left,
            _filter_matching_chars(
                right, left.variants or right.variants or _all_characters()
            ),
        )
        for left, right in product(left_classes, right_classes)
    )


def _filter_matching_chars(char_class: CharClass, characters: str) -> str:
    return "".join(
        run
        for pattern in char_class.written
        for run in regex.findall(f"{pattern}+", characters)
    )


def _all_characters() -> str:
    """Return all Unicode characters except surrogates. Built on demand to avoid serializing megabytes to executors."""
    return np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
