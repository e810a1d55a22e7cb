"""User-supplied, Perl-style regular expressions.

The execution engine depends only on the pattern's structure. Common patterns run in the JVM as built-in Spark
functions. The rest, especially those that may backtrack through a repeated group, run in the non-recursive `regex`
package. Both engines find the same matches, except that classes such as `\\w` follow each engine's Unicode version.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.functions.pattern_gaps import limit_gap_backtracking
from crawlshelf.functions.pattern_loops import make_loops_possessive
from crawlshelf.functions.pattern_tree import (
    BRACKET_EXPRESSION,
    Node,
    to_java_regex,
    required_literals,
    shortest,
    is_jvm_compatible,
    parse_pattern,
)

# Matches quoted text, escapes and character classes (where metacharacters are literal), groups, '$' and a literal '{'.
_SYNTAX_TOKEN = re.compile(
    rf"""\\Q(?P<quoted>.*?)(?:\\E|\Z) | \\(?:x\{{|N\{{U\+)(?P<code>[0-9A-Fa-f]{{1,6}})\}} | \\c(?P<control>[@-_a-z])
    | \\(?P<reference>[kg][<{{']-?\w+[>}}'] | g-?[0-9]+) | \\[NpP]\{{[^}}0-9,][^}}]*\}} | \\.
    | \(\?\#[^)]*\) | \(\?\( | \(\?'(?P<name>\w+)' | (?P<capture>\((?![?*]) | \(\?P?<\w+>)
    | (?P<set>{BRACKET_EXPRESSION}) | \$ | \{{(?![0-9]+(?:,[0-9]*)?\}}|,[0-9]+\}})""",
    re.DOTALL | re.VERBOSE,
)
_VERTICAL_WHITESPACE = r"\n-\r\x85\u2028\u2029"
# Translations from Perl syntax to `regex` syntax, inside and outside character classes.
_CHAR_CLASS_TRANSLATIONS = {r"\e": r"\x1b", r"\E": "", r"\v": _VERTICAL_WHITESPACE}
_ESCAPE_TRANSLATIONS = _CHAR_CLASS_TRANSLATIONS | {
    r"\z": r"\Z",
    r"\Z": r"(?=\n?\Z)",
    r"\N": r"[^\n]",
    r"\H": r"[^\h]",
    r"\v": f"[{_VERTICAL_WHITESPACE}]",
    r"\V": f"[^{_VERTICAL_WHITESPACE}]",
    "{": r"\{",
}
# Above this many literals, searching for each in turn costs more than the regex match it might avoid.
_MAX_PREFILTER_LITERALS = 8


class InvalidPattern(ValueError):
    """Raised when a string is not a valid regular expression."""


@dataclass(frozen=True)
class Pattern:
    matcher: regex.Pattern
    tree: Node | None

    def for_jvm(
        self, all_matches: bool = False, group_only: bool = False
    ) -> str | None:
        """Return the Java regex for Spark's built-in functions, or None if the pattern requires `matcher`.

        The JVM skips a character after an empty match, so `all_matches` rules out patterns that allow one.
        `group_only` is for callers that read only the first match's group and treat an empty group as no match.
        """
        if self.tree is None or (all_matches and not shortest(self.tree)):
            return None
        try:
            tree = (
                self.tree
                if is_jvm_compatible(self.tree)
                else make_loops_possessive(self.tree)
            )
            return (
                to_java_regex(limit_gap_backtracking(tree, group_only))
                if is_jvm_compatible(tree)
                else None
            )
        except RecursionError:
            return None

    def required(self, normalize: Callable[[str], str] = str) -> list[str]:
        """Return literals of which every match contains at least one, after normalizing both, or [''] if unknown."""
        return (
            [""]
            if self.tree is None
            else sorted(required_literals(self.tree, normalize))
        )

    def may_match(self, text: Column) -> Column:
        """Return a cheap prefilter on the raw bytes that is true for every string containing a match."""
        literals = self.required()
        if "" in literals or len(literals) > _MAX_PREFILTER_LITERALS:
            return F.isnotnull(text)
        return F.greatest(F.lit(False), *map(text.contains, literals))


def compile_pattern(
    pattern: str,
    ignore_case: bool = False,
    strict_end: bool = False,
    groups_read: int = 1,
) -> Pattern:
    """Compile a Perl-style regular expression.

    With `strict_end`, '$' matches only at the end of the string, not before a trailing newline.
    In the JVM, only the first `groups_read` groups capture.
    """
    translations = _ESCAPE_TRANSLATIONS | ({"$": r"\Z"} if strict_end else {})
    try:
        source = _translate_syntax(pattern, translations)
        matcher = regex.compile(
            source, regex.IGNORECASE if ignore_case else 0, cache_pattern=False
        )
    except Exception as error:
        # Besides regex.error, the compiler raises KeyError, OverflowError and others on malformed patterns.
        raise InvalidPattern(
            f"invalid regular expression {pattern!r}: {error}"
        ) from None
    return Pattern(matcher, parse_pattern(source, ignore_case, groups_read))


def _translate_syntax(pattern: str, translations: dict[str, str]) -> str:
    group_count = 0

    def translate_token(token: re.Match) -> str:
        nonlocal group_count
        group_count += bool(token["capture"] or token["name"])
        if token["quoted"] is not None:
            return re.escape(token["quoted"])
        if token["code"]:
            return rf"\U{int(token['code'], 16):08x}"
        if token["control"]:
            return rf"\x{ord(token['control']) % 32:02x}"
        if token["reference"]:
            group = token["reference"][1:].strip("<>{}'")
            return f"(?P={range(1, group_count + 1)[int(group)] if group.startswith('-') else group})"
        if translations is not _CHAR_CLASS_TRANSLATIONS and token["name"]:
            return f"(?P<{token['name']}>"
        if token["set"]:
            return f"[{_translate_syntax(token[0][1:-1], _CHAR_CLASS_TRANSLATIONS)}]"
        return translations.get(token[0], token[0])

    return _SYNTAX_TOKEN.sub(translate_token, pattern)
