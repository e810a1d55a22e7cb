"""Limit backtracking across wildcard gaps so that a non-matching pattern fails in a single pass.

Rules often have the form "delimiter, any text, delimiter", as in `(?s)<li>(.*?)</li>`. On a page with unclosed items,
the regex engine scans to the end of the page from every `<li>`, and each additional gap multiplies the cost.
However, a gap after the first `<li>` can reach every position that a gap after a later one can. So if the first
attempt fails, all attempts fail, provided that the delimiter is unambiguous: each start position has a unique end
position, and a later start never gives an earlier end.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

from crawlshelf.functions.pattern_loops import are_disjoint, matches_any_character
from crawlshelf.functions.pattern_tree import (
    ANY,
    ATOMIC,
    CAPTURE,
    Anchor,
    Group,
    Node,
    CharClass,
    Repeat,
    Concatenation,
    iter_sequence,
)

# Explicit form of the engine's implicit search: lazily skip characters from the position where the search starts.
_SEARCH_PREFIX = (Anchor(r"\G"), Repeat(ANY, 0, math.inf, "?"))


def limit_gap_backtracking(tree: Node, group_only: bool = False) -> Node:
    """Return an equivalent tree that never retries an unambiguous delimiter preceding a gap.

    With `group_only`, a failed match may instead appear as a first match whose group is unset. This preserves the
    JVM's fast search for a literal prefix.
    """
    prefix, *segments = _split_at_gaps(tree)
    if not segments:
        return tree
    suffix = Concatenation(
        (*map(_make_atomic, segments[:-1]), Concatenation(segments[-1]))
    )
    delimiter = list(iter_sequence(Concatenation(prefix)))
    # A leading repeated character class is already attempted only at the start of a run.
    if (
        delimiter and isinstance(delimiter[0], Repeat)
    ) or not _is_unambiguous_delimiter(delimiter):
        return Concatenation((*prefix, suffix))
    # A capturing group before the last gap would retain its text after a failed match.
    early_group_types = (
        part.opening
        for part in chain(prefix, *segments[:-1])
        if isinstance(part, Group)
    )
    if group_only and CAPTURE not in early_group_types:
        return Concatenation((*prefix, Repeat(suffix, 0, 1, "")))
    return Concatenation(
        (Group(Concatenation(_SEARCH_PREFIX + prefix), ATOMIC), suffix)
    )


def _make_atomic(stretch: tuple[Node, ...]) -> Node:
    """Wrap a lazy gap and its unambiguous delimiter in an atomic group.

    A greedy gap tries the last occurrence of its delimiter first, so it must be able to backtrack to earlier ones.
    """
    gap, *delimiter = iter_sequence(Concatenation(stretch))
    return (
        Group(Concatenation(stretch), ATOMIC)
        if gap.manner == "?" and _is_unambiguous_delimiter(delimiter)
        else Concatenation(stretch)
    )


def _split_at_gaps(tree: Node) -> list[tuple[Node, ...]]:
    """Split a pattern into a prefix and one segment starting at each gap. Groups are never split."""
    segments: list[list[Node]] = [[]]
    for part in _flatten_sequence(tree):
        match next(iter_sequence(part), None):
            case Repeat(
                CharClass() as char_class, _, math.inf, "" | "?"
            ) if matches_any_character(char_class):
                segments.append([])
        segments[-1].append(part)
    return list(map(tuple, segments))


def _flatten_sequence(node: Node) -> Iterator[Node]:
    if isinstance(node, Concatenation):
        for part in node.parts:
            yield from _flatten_sequence(part)
    else:
        yield node


def _is_unambiguous_delimiter(delimiter: Sequence[Node]) -> bool:
    return all(_has_unique_end(*pair) for pair in pairwise([*delimiter, None]))


def _has_unique_end(node: Node, next_node: Node | None) -> bool:
    """Return True for a character, a zero-width assertion, or a run terminated by the next character (`[^>]*>`)."""
    match node, next_node:
        case CharClass() | Anchor(), _:
            return True
        case Group(_, opening), _:
            return opening != ATOMIC
        case Repeat(CharClass() as char_class), CharClass():
            return are_disjoint(char_class, next_node)
    return False
