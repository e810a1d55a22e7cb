"""Parse regular expressions into a syntax tree and analyze JVM compatibility and required literals.

JVM compatibility: Java's regex engine recurses on every repetition of a group, so on long input such a pattern
overflows the stack and crashes the executor. Trees with bounded recursion depth are translated to Java syntax,
avoiding any flags or constructs that Perl and Java interpret differently.

Required literals: substrings that a match must contain, used to filter out most pages and titles before matching.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import regex

# Conservative limit: a JVM thread's default stack fits many times this number of regex engine frames.
MAX_STACK_FRAMES = 2000

CAPTURE, ATOMIC = "(", "(?>"
# Java syntax for the end of input, and for '$' without and with the multiline flag.
TEXT_END = r"\z"
LINE_ENDS = (r"(?=\n?\z)", r"(?![^\n])")
BRACKET_EXPRESSION = r"\[\^?+\]?+(?:\\.|\[:\^?[a-z]+:\]|[^\]\\])*+\]"

_CHARACTER = (
    r"\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[afnrt]|\\[^0-9A-Za-z]"
)
# Character classes that are defined identically in Perl and Java.
_NAMED_CLASS = r"\\[dDsSwW]|\\[pP]\{(?:[LMNPSZ]|Cyrillic|Greek|Han|Hangul|Hiragana|Katakana|Latin)\}"
# Character classes that Java lacks or defines differently, mapped to their members in Java syntax.
_POSIX_CLASSES = {
    "[:alnum:]": r"\p{IsAlphabetic}0-9",
    "[:alpha:]": r"\p{IsAlphabetic}",
    "[:blank:]": r"\t\p{Zs}",
    "[:digit:]": "0-9",
    "[:lower:]": r"\p{IsLowercase}",
    "[:space:]": r"\s",
    "[:upper:]": r"\p{IsUppercase}",
    "[:word:]": r"\w",
    "[:xdigit:]": "0-9A-Fa-f",
    r"\h": r"\t\p{Zs}",
}
_CLASS = "|".join([_NAMED_CLASS, *map(re.escape, _POSIX_CLASSES)])
_CLASS_MEMBER = re.compile(
    rf"({_CLASS})(?!-.)|({_CHARACTER}|(?!\[:)[^\\])(?:-({_CHARACTER}|[^\\\[])|(?!-.))",
    re.DOTALL,
)
_ATOM = re.compile(
    rf"""(?P<scope>\(\?(?P<on>[ims]*)(?:-(?P<off>[ims]+))?:) | (?P<special>\(\?(?:<?[=!]|>))
    | (?P<capture>\((?![?*]) | \(\?P?<(?P<name>\w+)>) | (?P<anchor>[\^$] | \\[AZb]) | (?P<dot>\.)
    | (?P<set>{BRACKET_EXPRESSION} | {_NAMED_CLASS} | \\h) | (?P<character>{_CHARACTER} | [^\\()\[|*+?{{])""",
    re.DOTALL | re.VERBOSE,
)
_QUANTIFIER = re.compile(
    r"(?:(?P<sign>[*+?])|\{(?P<least>[0-9]*)(?:,(?P<most>[0-9]*))?\})(?P<manner>[?+]?)"
)
_FLAGS, _BAR, _CLOSE, _END = map(re.compile, (r"\(\?([ims]+)\)", r"\|", r"\)", r"\Z"))
_QUANTIFIER_BOUNDS = {"*": (0, math.inf), "+": (1, math.inf), "?": (0, 1)}
_ANCHORS = {"^": r"\A", "$": LINE_ENDS[0], r"\A": r"\A", r"\Z": TEXT_END, r"\b": r"\b"}
_LINE_ANCHORS = _ANCHORS | {"^": r"(?<![^\n])", "$": LINE_ENDS[1]}
# All characters with a case variant. They all lie in the first two Unicode planes.
_CASED = "".join(
    regex.findall(r"\p{Changes_When_Casemapped}+", "".join(map(chr, range(0x20000))))
)


@dataclass(frozen=True)
class CharClass:
    """Matches one character from a set. For a literal, `variants` holds every case variant that matches."""

    java: str
    variants: str = ""
    written: tuple[str, ...] = field(default=(), compare=False)
    """The character sets whose union forms this class, in the syntax of the `regex` package."""


ANY = CharClass(".", written=("(?s).",))


@dataclass(frozen=True)
class Anchor:
    java: str


@dataclass(frozen=True)
class Concatenation:
    parts: tuple[Node, ...]


@dataclass(frozen=True)
class Alternation:
    parts: tuple[Node, ...]


@dataclass(frozen=True)
class Group:
    """A capturing group, atomic group or lookaround. Non-capturing groups and unused captures produce no Group node."""

    body: Node
    opening: str


@dataclass(frozen=True)
class Repeat:
    body: Node
    least: int
    most: float
    manner: str


Node = CharClass | Anchor | Concatenation | Alternation | Group | Repeat


class _UnsupportedSyntax(Exception):
    """Raised for syntax that the tree cannot represent, such as a backreference."""


def parse_pattern(source: str, ignore_case: bool, groups_read: int) -> Node | None:
    """Parse a pattern accepted by the `regex` package into a tree, or return None if it uses unsupported syntax.

    Only the first `groups_read` groups capture, so the inner group of `((.|\\n)*)` can reduce to a character class.
    """
    try:
        return _PatternParser(source, groups_read).whole(
            {"i"} if ignore_case else set()
        )
    except (_UnsupportedSyntax, RecursionError):
        return None


def is_jvm_compatible(tree: Node) -> bool:
    """Check whether the JVM is guaranteed to find the same matches without overflowing the stack."""
    return _max_stack_frames(tree) <= MAX_STACK_FRAMES


def to_java_regex(tree: Node) -> str:
    return f"(?sU){_run_start_guard(tree)}{_node_to_java(tree)}"


def shortest(node: Node) -> int:
    """Return the minimum match length in characters."""
    match node:
        case CharClass():
            return 1
        case Concatenation(parts):
            return sum(map(shortest, parts))
        case Alternation(parts):
            return min(map(shortest, parts))
        case Repeat(body, min_count):
            return min_count * shortest(body)
        case Group(body, opening) if opening in (CAPTURE, ATOMIC):
            return shortest(body)
    return 0


def required_literals(node: Node, fold_case: Callable[[str], str]) -> frozenset[str]:
    """Return literals such that every match contains at least one, after applying `fold_case` to both.

    Longer literals are preferred. An empty string means there is no constraint.
    """

    def is_literal(part: Node) -> bool:
        return (
            isinstance(part, CharClass) and len(set(map(fold_case, part.variants))) == 1
        )

    candidates = [frozenset([""])]
    for is_literal_run, parts in groupby(iter_sequence(node), is_literal):
        if is_literal_run:
            candidates.append(frozenset(["".join(part.variants[0] for part in parts)]))
            continue
        for part in parts:
            if isinstance(part, Alternation):
                candidates.append(
                    frozenset().union(
                        *(required_literals(branch, fold_case) for branch in part.parts)
                    )
                )
            elif isinstance(part, Repeat) and part.least:
                candidates.append(required_literals(part.body, fold_case))
    return max(
        candidates, key=lambda literals: (min(map(len, literals)), -len(literals))
    )


def iter_sequence(node: Node) -> Iterator[Node]:
    """Yield nodes in match order, flattening concatenations and capturing groups."""
    if isinstance(node, Concatenation):
        for part in node.parts:
            yield from iter_sequence(part)
    elif isinstance(node, Group) and node.opening == CAPTURE:
        yield from iter_sequence(node.body)
    else:
        yield node


def _max_stack_frames(node: Node, may_capture: bool = True) -> float:
    """Return an upper bound on JVM stack frames for any input, or infinity if unbounded or if matches would differ.

    The JVM repeats a single character iteratively unless it is greedy with a finite maximum, and a group only if it is
    possessive. Its results differ for repeated empty matches, captures that are not reset on backtracking, and
    lookbehinds over non-BMP characters.
    """
    match node:
        case CharClass(java, variants):
            return 1 if variants else len(java)
        case Anchor(java):
            return len(java)
        case Concatenation(parts):
            return sum(_max_stack_frames(part, may_capture) for part in parts)
        case Alternation(parts):
            return 4 + max(_max_stack_frames(part, may_capture) for part in parts)
        case Group(body, "("):
            return 2 + _max_stack_frames(body) if may_capture else math.inf
        case Group(body, "(?<=" | "(?<!") if not all(
            map(_is_bmp_literal, iter_sequence(body))
        ):
            return math.inf
        case Group(body):
            return 4 + _max_stack_frames(body, may_capture=False)
        case Repeat(CharClass() as body, _, max_count, modifier):
            return (
                2
                + _max_stack_frames(body)
                + (0 if modifier or max_count == math.inf else max_count)
            )
        case Repeat(body, min_count, _, "+") if min_count <= 1 and shortest(body):
            return 4 + _max_stack_frames(body, may_capture=False)
        case Repeat(body, min_count, max_count, "" | "?") if max_count and shortest(
            body
        ):
            return max_count * (
                4
                + _max_stack_frames(
                    body, may_capture and (min_count, max_count) == (0, 1)
                )
            )
    return math.inf


def _is_bmp_literal(node: Node) -> bool:
    return (
        isinstance(node, CharClass) and "" < max(node.variants, default="") <= "\uffff"
    )


def _run_start_guard(tree: Node) -> str:
    """Return an assertion that anchors a leading unbounded character repeat to the start of a run.

    Without it, `([^<>]+) pages` would be retried at every position in the run, taking quadratic time per paragraph.
    """
    match next(iter_sequence(tree), None):
        case Repeat(CharClass("."), _, math.inf):
            return r"\G"
        case Repeat(CharClass(java), _, math.inf):
            return rf"(?:\G|(?<![{java}&&\P{{Cs}}]))"
    return ""


def _node_to_java(node: Node) -> str:
    match node:
        case Concatenation(parts):
            return "".join(map(_node_to_java, parts))
        case Alternation(parts):
            return f"(?:{'|'.join(map(_node_to_java, parts))})"
        case Group(body, opening):
            return f"{opening}{_node_to_java(body)})"
        case Repeat(body, min_count, max_count, modifier):
            symbols = {bounds: symbol for symbol, bounds in _QUANTIFIER_BOUNDS.items()}
            quantifier = symbols.get(
                (min_count, max_count),
                f"{{{min_count},{'' if max_count == math.inf else max_count}}}",
            )
            return (
                (
                    body.java
                    if isinstance(body, CharClass)
                    else f"(?:{_node_to_java(body)})"
                )
                + quantifier
                + modifier
            )
    return node.java


class _PatternParser:
    def __init__(self, source: str, groups_read: int):
        self.source = source
        self.place = 0
        self.names = set()
        self.captures_left = groups_read

    def whole(self, flags: set[str]) -> Node:
        while inline_flags := self._take(_FLAGS):
            flags = flags | set(inline_flags[1])
        return self._choice(flags, until=_END)

    def _take(self, token: re.Pattern) -> re.Match | None:
        if match := token.match(self.source, self.place):
            self.place = match.end()
        return match

    def _choice(self, flags: set[str], until: re.Pattern = _CLOSE) -> Node:
        """Parse an alternation. Single-character branches merge into one class, so `(?:.|\\n)*` needs no group."""
        branches = [self._series(flags)]
        while self._take(_BAR):
            branches.append(self._series(flags))
        if not self._take(until):
            raise _UnsupportedSyntax
        if len(branches) == 1:
            return branches[0]
        if not all(isinstance(branch, CharClass) for branch in branches):
            return Alternation(tuple(branches))
        if ANY in branches:
            return ANY
        written = tuple(pattern for branch in branches for pattern in branch.written)
        return CharClass(
            f"[{''.join(f'[{branch.java}]' for branch in branches)}]", written=written
        )

    def _series(self, flags: set[str]) -> Node:
        parts = []
        while atom := self._take(_ATOM):
            node = self._atom(atom, flags)
            parts.append(
                _parse_quantifier(node, quantifier)
                if (quantifier := self._take(_QUANTIFIER))
                else node
            )
        return parts[0] if len(parts) == 1 else Concatenation(tuple(parts))

    def _atom(self, atom: re.Match, flags: set[str]) -> Node:
        if atom["name"] in self.names:
            raise _UnsupportedSyntax
        if atom["name"]:
            self.names.add(atom["name"])
        if atom["scope"]:
            return self._choice((flags | set(atom["on"])) - set(atom["off"] or ""))
        if atom["capture"] and not self.captures_left:
            return self._choice(flags)
        if atom["capture"] or atom["special"]:
            self.captures_left -= bool(atom["capture"])
            return Group(self._choice(flags), atom["special"] or CAPTURE)
        if atom["anchor"]:
            return Anchor((_LINE_ANCHORS if "m" in flags else _ANCHORS)[atom[0]])
        if atom["dot"]:
            return ANY if "s" in flags else CharClass(r"[^\n]", written=(".",))
        return (_parse_char_class if atom["set"] else _parse_literal)(
            atom[0], "i" in flags
        )


def _parse_quantifier(body: Node, quantifier: re.Match) -> Repeat:
    min_count = int(quantifier["least"] or 0)
    max_count = (
        min_count
        if quantifier["most"] is None
        else int(quantifier["most"]) if quantifier["most"] else math.inf
    )
    return Repeat(
        body,
        *_QUANTIFIER_BOUNDS.get(quantifier["sign"], (min_count, max_count)),
        quantifier["manner"],
    )


def _parse_literal(written: str, ignore_case: bool) -> CharClass:
    variants = character = _unescape_char(written)
    if ignore_case and character in _CASED:
        variants += _case_sensitive_chars(written)
    java = "".join(map(_escape_char, variants))
    return CharClass(
        java if variants == character else f"[{java}]",
        variants,
        (f"[{re.escape(variants)}]",),
    )


def _parse_char_class(written: str, ignore_case: bool) -> CharClass:
    opening = "[^" if written.startswith("[^") else "["
    body = written[len(opening) : -1] if written[0] == "[" else written
    position = 0
    members = []
    while position < len(body):
        if not (member := _CLASS_MEMBER.match(body, position)):
            raise _UnsupportedSyntax
        (named_class, *endpoints), position = member.groups(), member.end()
        escaped = (
            _escape_char(_unescape_char(endpoint)) for endpoint in endpoints if endpoint
        )
        members.append(
            _POSIX_CLASSES.get(named_class, named_class.replace("{", "{Is"))
            if named_class
            else "-".join(escaped)
        )
    members += map(_escape_char, _case_sensitive_chars(written) if ignore_case else "")
    return CharClass(
        f"{opening}{''.join(members)}]",
        written=(f"(?i){written}" if ignore_case else written,),
    )


def _unescape_char(written: str) -> str:
    if len(written) > 2:
        return chr(int(written[2:], 16))
    return {r"\a": "\a", r"\f": "\f", r"\n": "\n", r"\r": "\r", r"\t": "\t"}.get(
        written, written[-1]
    )


def _escape_char(character: str) -> str:
    if not character.isprintable():
        return rf"\x{{{ord(character):x}}}"
    return f"\\{character}" if character in r"\^$.|?*+()[]{}&-" else character


def _case_sensitive_chars(written: str) -> str:
    """Return the characters that a literal or character class matches differently in case-insensitive mode."""
    case_sensitive, case_insensitive = (
        set(regex.findall(flag + written, _CASED)) for flag in ("", "(?i)")
    )
    return "".join(sorted(case_sensitive ^ case_insensitive))
