"""Tests for Perl regex syntax, static analysis of patterns, and match parity between the JVM and Python."""

import random
import re
import time

import pytest
import regex
from pyspark.sql import functions as F

from crawlshelf.functions.patterns import InvalidPattern, compile_pattern
from crawlshelf.operators import search
from tests.support.tables import evaluate, frame

LETTERS = "aabbAB1 <\néKkſıİ雾😀"
CHARACTER_CLASSES = [
    ".",
    r"\w",
    r"\W",
    r"\s",
    r"\d",
    r"\p{Han}",
    r"\P{L}",
    "[ab]",
    "[^a]",
    "[^<😀]",
    "[a-k]",
    r"[^\sB]",
    "[]a&&-]",
]
QUANTIFIERS = ["", "", "", "*", "+", "?", "{2}", "{1,3}", "{,2}", "{2,}"]
GROUP_PREFIXES = [
    "(",
    "(",
    "(?:",
    "(?:",
    "(?i:",
    "(?s:",
    "(?-i:",
    "(?>",
    "(?=",
    "(?!",
    "(?<=",
    "(?<!",
]


def random_pattern(rng: random.Random, depth: int = 2) -> str:
    def random_term() -> str:
        if rng.random() < 0.1:
            return rng.choice(["^", "$", r"\b", r"\A", r"\z", r"\Z"])
        atom = rng.choice([rng.choice(LETTERS), rng.choice(CHARACTER_CLASSES)])
        quantifier = rng.choice(QUANTIFIERS)
        if depth and rng.random() < 0.3:
            atom = f"{rng.choice(GROUP_PREFIXES)}{random_pattern(rng, depth - 1)})"
        return (
            atom + quantifier + (rng.choice(["", "", "?", "+"]) if quantifier else "")
        )

    return "|".join(
        "".join(random_term() for _ in range(rng.randint(1, 3)))
        for _ in range(rng.choice([1, 1, 2]))
    )


def reference_matches(raw_pattern: str, text: str) -> list[str]:
    """Return reference matches from `re`, since `regex` can miss matches in partially case-insensitive patterns."""
    assert "i:" in raw_pattern
    source = compile_pattern(
        raw_pattern.replace(r"\p{Han}", "雾").replace(r"\P{L}", r"[\W\d]")
    ).matcher.pattern
    return [match[1] or "" for match in re.finditer(source, text)]


def test_random_patterns_have_jvm_parity_and_valid_required_literals(spark):
    rng, cases = random.Random(0), []
    for _ in range(6000):
        flags = rng.choice(["", "", "(?i)", "(?s)", "(?m)"])
        raw_pattern = (
            f"{flags}({random_pattern(rng)}){rng.choice(['', random_pattern(rng, 1)])}"
        )
        pattern = compile_pattern(raw_pattern)
        for text in (
            "".join(rng.choices(LETTERS, k=rng.randrange(12))) for _ in range(8)
        ):
            expected = [match[1] or "" for match in pattern.matcher.finditer(text)]
            assert not expected or any(
                literal in text for literal in pattern.required()
            ), (raw_pattern, text)
            if regexp := pattern.for_jvm():
                cases.append(
                    (
                        text,
                        regexp,
                        raw_pattern,
                        expected,
                        None if pattern.for_jvm(all_matches=True) else 1,
                    )
                )
    texts, jvm_patterns, *_ = zip(*cases)
    results = evaluate(
        spark,
        lambda text, regexp: F.regexp_extract_all(text, regexp, 1),
        list(texts),
        list(jvm_patterns),
    )
    assert len(cases) > 20_000
    for actual, (text, _, raw_pattern, expected, limit) in zip(results, cases):
        assert actual[:limit] == expected[:limit] or actual == reference_matches(
            raw_pattern, text
        ), (raw_pattern, text)


def test_stack_safe_patterns_match_long_texts(spark):
    safe_patterns = [
        r"((?:.|\n)*)",
        r"((?:\s|\S)+?)$",
        r"(?s)(.{0,900}.*)",
        r"((?:a😀|\n)*+)",
        r"((?:[^\n]+\n){1,99}(?s:.)+)",
    ]
    text = "a😀\n" * 200_000 + "a😀"
    jvm_patterns = [
        compile_pattern(raw_pattern).for_jvm() for raw_pattern in safe_patterns
    ]
    lengths = evaluate(
        spark,
        lambda text, regexp: F.length(F.regexp_substr(text, regexp)),
        [text] * len(safe_patterns),
        jvm_patterns,
    )
    assert lengths == [len(text)] * len(safe_patterns)


def test_common_rules_with_repeated_groups_run_in_jvm_on_long_pages(spark):
    repeats = 100_000
    cases = [
        (r"<p>((.|\n)*?)</p>", "<p>{}</p>", "a😀\n" * repeats),
        (r"((?:ab|\n)*)", "{}a", "ab\n" * repeats),
        (
            r"pages:(?:&nbsp;|\s|<[^>]+>)*(\d+)",
            "pages:" + "&nbsp; <b>" * repeats + "{}",
            "320",
        ),
        (r"(\d{1,3}(,\d{3})*) votes", "of {} votes", "1" + ",000" * repeats),
        (r'title: "((?:[^"\\]|\\.)*)"', 'title: "{}"', '😀\\"a' * repeats),
        (r"(?s)<p>((?:(?!</p>).)*)</p>", "<p>{}</p></p>", "<b>😀\n" * repeats),
        (r"^((?:\w+(?:-\w+)*;)+?)$", "{}\n", "a-b-c;" * repeats),
    ]
    jvm_patterns = [
        compile_pattern(raw_pattern).for_jvm() for raw_pattern, _, _ in cases
    ]
    assert all(jvm_patterns)
    pages = [template.format(value) for _, template, value in cases]
    results = evaluate(
        spark,
        lambda page, regexp: F.call_function("regexp_extract", page, regexp),
        pages,
        jvm_patterns,
    )
    assert [actual == value for actual, (_, _, value) in zip(results, cases)] == [
        True
    ] * len(cases)


def random_repeated_group(rng: random.Random, depth: int = 1) -> str:
    """Generate a repeated group over a small alphabet so that matching often backtracks."""

    def random_term() -> str:
        if depth and rng.random() < 0.15:
            return random_repeated_group(rng, depth - 1)
        atom = rng.choice(["a", "b", "c", "\n", "[ab]", "[^a]", "."])
        return (
            rng.choice(["", "", "", "", "(?!a)", "(?!ab)"])
            + atom
            + rng.choice(["", "", "", "?", "+", "*", "+?"])
        )

    alternatives = (
        "".join(random_term() for _ in range(rng.randint(1, 2)))
        for _ in range(rng.randint(1, 2))
    )
    return f"(?:{'|'.join(alternatives)}){rng.choice(['*', '*', '+', '*?', '+?'])}"


def test_possessive_quantifier_rewrite_preserves_matches(spark):
    rng, cases = random.Random(1), []
    for _ in range(4000):
        suffix = rng.choice(
            [
                "",
                "a",
                "ab",
                "c",
                "b?",
                "b?c",
                "$",
                r"\z",
                r"\b",
                "(?=c)",
                "(?:a|bc)",
                "(?m:$)",
            ]
        )
        pattern = compile_pattern(
            raw_pattern := f"({random_repeated_group(rng)}){suffix}"
        )
        if regexp := pattern.for_jvm():
            for text in (
                "".join(rng.choices("aabbc\n", k=rng.randrange(10))) for _ in range(20)
            ):
                cases.append(
                    (
                        text,
                        regexp,
                        raw_pattern,
                        (match := pattern.matcher.search(text)) and match[1],
                    )
                )
    texts, jvm_patterns, *_ = zip(*cases)
    results = evaluate(
        spark,
        lambda text, regexp: F.get(F.regexp_extract_all(text, regexp, 1), 0),
        list(texts),
        list(jvm_patterns),
    )
    assert len(cases) > 10_000
    assert [case for actual, case in zip(results, cases) if actual != case[-1]] == []


def random_delimited_pattern(rng: random.Random) -> str:
    """Generate alternating delimiters (some unsafe to make atomic) and wildcards, capturing a random span."""
    delimiters = [
        "a",
        "b",
        "c",
        "ab",
        "😀",
        "[ab]",
        "a[^c]*c",
        "a+b",
        "b?c",
        "a+",
        "b??",
        "a*a",
        "(?:abc|b)",
        "(?>abc|b)",
    ]
    delimiters += [
        "",
        r"\b",
        "^",
        "$",
        "(?=a)",
        "b(?!c)",
        "(?<=a)b",
        "a{1,2}c",
        "a[ab]*?b",
    ]
    wildcards = ["(?s:.)*?"] * 4 + [
        "(?s:.)+?",
        "(?s:.)*",
        "(?s:.)*+",
        r"[\s\S]*?",
        r"(?:.|\n){2,}?",
        ".*?",
        "[^c]*?",
    ]
    parts = [
        rng.choice(wildcards if i % 2 else delimiters)
        for i in range(rng.choice([3, 5, 7]))
    ]
    start, stop = sorted(rng.sample(range(len(parts) + 1), 2))
    return "".join([*parts[:start], "(", *parts[start:stop], ")", *parts[stop:]])


def test_atomic_delimiter_rewrite_preserves_matches(spark):
    rng, cases = random.Random(2), []
    for _ in range(3000):
        pattern = compile_pattern(raw_pattern := random_delimited_pattern(rng))
        jvm_patterns = (pattern.for_jvm(), pattern.for_jvm(group_only=True))
        limit = None if pattern.for_jvm(True) else 1
        for text in (
            "".join(rng.choices("aaabbbcc\n😀", k=rng.randrange(24))) for _ in range(15)
        ):
            cases.append(
                (
                    text,
                    *jvm_patterns,
                    raw_pattern,
                    limit,
                    [match[1] for match in pattern.matcher.finditer(text)],
                )
            )

    def extract_groups(text, regexp, group_regexp):
        return F.struct(
            F.regexp_extract_all(text, regexp, 1),
            F.call_function("regexp_extract", text, group_regexp),
        )

    texts, jvm_patterns, group_patterns, *_ = map(list, zip(*cases))
    assert (
        sum(
            "(?>" in regexp and "(?>" not in raw_pattern
            for _, regexp, _, raw_pattern, *_ in cases
        )
        > 10_000
    )
    for (matches, first), (*case, limit, expected) in zip(
        evaluate(spark, extract_groups, texts, jvm_patterns, group_patterns), cases
    ):
        assert (matches[:limit], first) == (
            expected[:limit],
            "".join(expected[:1]),
        ), case


@pytest.mark.parametrize("group_only", [False, True])
def test_unclosed_tags_fail_to_match_in_linear_time(spark, group_only):
    rules = [
        r"(?s)<li>(.*?)</li>",
        r"(?is)<li[^>]*>.*?<b>(.*?)</b>.*?</li>",
        r"<li>([\s\S]*)</li>",
        r"(?s)(<li>).*?x",
    ]
    jvm_patterns = [
        compile_pattern(raw_pattern).for_jvm(group_only=group_only)
        for raw_pattern in rules
    ]
    pages = ["</li>" + "<li>an <b>entry</b> of a list" * 30_000] * len(rules)
    start_time = time.monotonic()
    results = evaluate(
        spark,
        lambda page, regexp: F.call_function("regexp_extract", page, regexp),
        pages,
        jvm_patterns,
    )
    # Rescanning to the end of the page from every <li> would take minutes per rule.
    assert results == [""] * len(rules) and time.monotonic() - start_time < 30


def test_posix_classes_match_same_characters_in_jvm_and_python(spark):
    names = [
        "alnum",
        "alpha",
        "blank",
        "digit",
        "lower",
        "space",
        "upper",
        "word",
        "xdigit",
    ]
    classes = [
        r"\h",
        r"\H",
        *(f"[{negation}[:{name}:]<]" for name in names for negation in ("", "^")),
    ]
    patterns = [
        compile_pattern(f"({raw_pattern})")
        for raw_pattern in [*classes, "(?i:[[:alnum:]])", "(?i:[^[:xdigit:]])"]
    ]
    text = "".join(map(chr, range(1, 0x250))) + "᠎ 　٣雾Ａ😀"
    jvm_patterns = [pattern.for_jvm() for pattern in patterns]
    results = evaluate(
        spark,
        lambda text, regexp: F.regexp_extract_all(text, regexp, 1),
        [text] * len(jvm_patterns),
        jvm_patterns,
    )
    assert results == [pattern.matcher.findall(text) for pattern in patterns]


def test_repeated_first_group_runs_in_jvm_only_when_no_groups_are_read():
    assert compile_pattern("^(fog|lamp)+s", groups_read=0).for_jvm()
    assert not compile_pattern("^(fog|lamp)+s").for_jvm()


@pytest.mark.parametrize(
    "written",
    ["(?:a|ab)*c", "(?:ab?)+b", r"(?:\d+,?)*x", r"(?m)(?:\na)*$", "(?:(?!ab).)*a"],
)
def test_repeated_groups_that_may_backtrack_are_not_translated_for_jvm(written):
    assert compile_pattern(written).for_jvm() is None


@pytest.mark.parametrize(
    "written",
    [
        r"(?:ab|\n)*a",
        r"(?:[^<]|<(?!/p))+?",
        "(.)*",
        ".{0,50000}",
        "(?:a|bc){900}",
        r"(a)\1",
        "(?x)a b",
        "a(?i)b",
    ],
)
def test_stack_unsafe_or_unsupported_patterns_are_not_translated_for_jvm(written):
    assert compile_pattern(written).for_jvm() is None


@pytest.mark.parametrize(
    ("written", "literals"),
    [
        (r"(?s)ISBN:</span>(.*?)(?:<br|</div>)", ["ISBN:</span>"]),
        (r"a(bc)d\d", ["abcd"]),
        ("fog|^lamps?", ["fog", "lamp"]),
        ("x(?:abc)+(?:defg)*", ["abc"]),
        ("(?i)isbn: 9", [": 9"]),
        (r"abc|\d", [""]),
        ("(?!abc).", [""]),
    ],
)
def test_required_literals(written, literals):
    assert compile_pattern(written).required() == literals


def test_search_matches_all_unicode_case_variants(spark):
    letters = "".join(
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    )
    books = [{"book_id": letter, "title": f"a{letter}."} for letter in letters]
    titles = frame(spark, books, "book_id string, title string")
    terms = titles.selectExpr(
        "book_id AS term_id", "book_id || '.' AS keyword", "true AS is_literal"
    )
    matches = {
        (row.term_id, row.book_id)
        for row in search.run_saved_searches(titles, terms)[0].collect()
    }
    assert not matches ^ {
        (letter, variant)
        for letter in letters
        for variant in regex.findall(f"(?i){letter}", letters)
    }


@pytest.mark.parametrize(
    ("written", "hit", "miss"),
    [
        (r"(?<x>.)\k<x>", "aa", "ab"),
        (r"(?'x'.)\k'x'", "aa", "ab"),
        (r"(a)\g1", "aa", "ag1"),
        (r"(a)[(](b)\g{-1}\g-2", "a(bba", "a(bab"),
        (r"^\N+\N{2}$", "abc", "a\nbc"),
        (r"\N{U+41}\N{DIGIT ONE}\cJ\H\v\V", "A1\nx\ry", "A1\n \ry"),
        (r"[\x{4e66}]\p{Han}", "书书", "书a"),
        (r"a\Z", "a\n", "a\n\n"),
        (r"a\z", "a", "a\n"),
        ("^[[:alpha:]$]{2}{", "a${", "a{"),
    ],
)
def test_supports_perl_syntax(written, hit, miss):
    matcher = compile_pattern(written, strict_end=True).matcher
    assert matcher.search(hit) and not matcher.search(miss)


@pytest.mark.parametrize(
    "written", ["(3", "[a-", "(?V1)(?V0)x", r"\g{-1}", "a{99999999999}", "(" * 5000]
)
def test_compile_errors_raise_invalid_pattern(written):
    with pytest.raises(InvalidPattern):
        compile_pattern(written)
