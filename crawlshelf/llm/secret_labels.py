"""Bootstrap training data (value, before, after, path, is_secret) for teams with no reviewed findings yet."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.llm.secret_forest import DICTIONARY, SECRET_WORDS, candidates
from crawlshelf.sources.local import local_table

# In a template, {name:n} expands to n random items from the named alphabet, and {name:n:m} to between n and m items.
ALPHABETS = {
    "alnum": list(string.ascii_letters + string.digits),
    "base64": list(string.ascii_letters + string.digits + "+/"),
    "urlsafe": list(string.ascii_letters + string.digits + "-_"),
    "typed": list(string.ascii_letters + string.digits * 2 + "!#$%*?"),
    "sign": list("&,;:@"),
    "upper": list(string.ascii_uppercase + string.digits),
    "hex": list("0123456789abcdef"),
    "HEX": list("0123456789ABCDEF"),
    "digit": list(string.digits),
    "syllable": [
        consonant + vowel for consonant in "bcdfghlmnprst" for vowel in "aeiou"
    ],
    "word": DICTIONARY,
    "Word": [word.title() for word in DICTIONARY],
    "WORD": [word.upper() for word in DICTIONARY],
    "x": ["x"],
    "star": ["*"],
    "zero": ["0"],
    "a": ["a"],
    "dash": ["-"],
    "rule": list("-_+"),
}
# Published formats of widely used credentials. These are secrets in any context.
CREDENTIALS = [
    "AKIA{upper:16}",
    "AIza{urlsafe:35}",
    "ghp_{alnum:36}",
    "glpat-{urlsafe:20}",
    "hf_{alnum:34}",
    "sk-{alnum:24:48}",
    "sk_live_{alnum:24:32}",
    "xoxb-{digit:12}-{digit:12}-{alnum:24}",
    "eyJ{urlsafe:33}.eyJ{urlsafe:40:90}.{urlsafe:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64:64}\n{base64:20:64}\n-----END PRIVATE KEY-----",
]
# Secrets only when the preceding context indicates a credential.
DIGESTS = [
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    "{HEX:32:40}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
]
RANDOM_STRINGS = ["{alnum:16:48}", "{base64:40}", "{base64:43}=", "{typed:10:20}"]
# Secrets only in a password context. QUOTED_PASSWORDS must also be enclosed in quotes.
PASSWORDS = [
    "{typed:5:12}",
    "{alnum:6:12}",
    "{syllable:2:4}{digit:1:4}",
    "{Word:1}{digit:2:4}{typed:0:1}",
]
QUOTED_PASSWORDS = [
    "{typed:2:8}{sign:1}{typed:2:8}",
    "{alnum:2:6} {syllable:1:3} {typed:2:6}",
]
# Never secrets, regardless of context.
SHORT_VALUES = "{word:1} {Word:1} {WORD:1} {digit:1:3} {syllable:1:3} Bearer Basic {star:1:7} ${word:1}".split()
PLACEHOLDERS = [
    "{word:1}.{word:1}_{word:1}(",
    "your_{word:1}_key_here",
    "<{word:1}-{word:1}>",
    "${{WORD:1}_{WORD:1}}",
    "{WORD:1}_{WORD:1}_{WORD:1}",
    "{word:1}.{word:1}_{word:1}",
    "{word:1}{Word:2:4}",
    "{word:2:3}",
    "{x:8:40}",
    "sk-{x:24:48}",
    "{star:8:16}",
    "{zero:16:40}",
]
PLAIN = [
    "{syllable:4:14}",
    "{syllable:15:150}",
    "{a:16:300}",
    "{dash:16:120}",
    "{rule:16:120}",
    "{Word:1}{syllable:6:10}",
    "{WORD:4:6}",
    "{Word:3:6}",
    "{Word:2:3}{digit:1:3}{Word:1:2}",
    "{digit:8:20}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "+{digit:2}-{digit:3}-{digit:3}-{digit:4}",
    "{digit:4}-{digit:2}-{digit:2}T{digit:2}:{digit:2}:{digit:2}Z",
    "{syllable:2:4}-{syllable:2:4}-{syllable:2:4}-{digit:4}",
    "/{word:1}/{syllable:2:4}/{word:1}{digit:0:2}/{word:1}",
    "{syllable:2:5}.{digit:2}@{syllable:2}{digit:1}.example.com",
    "{Word:1}-{digit:1}.{digit:1}",
]
# The text before and after a value.
SECRET_CONTEXTS = [
    ('token = "', '"'),
    ("API_KEY=", "\n"),
    ('"client_secret": "', '",'),
    ("password: ", "\n"),
    ("aws_secret_access_key = ", "\n"),
    ("Authorization: Bearer ", "\n"),
    ("the key is ", " and"),
    ("postgres://admin:", "@db.example.com"),
]
QUOTED_PASSWORD_CONTEXTS = [('password = "', '"'), ("'passwd' => '", "',")]
PASSWORD_CONTEXTS = [
    *QUOTED_PASSWORD_CONTEXTS,
    ("DB_PASS=", "\n"),
    ("pwd: ", " and"),
    ("redis://app:", "@cache.example.com"),
]
IDENTIFIER_CONTEXTS = [
    ("commit ", "\n"),
    ("sha256: ", "\n"),
    ('checksum = "', '"'),
    ("request_id=", " "),
    ("md5 ", " "),
]
NEUTRAL_CONTEXTS = [("as it says in ", " and so on"), ("\n", "\n"), ("see ", ". Then")]
ASSIGNMENT_CONTEXTS = [
    ('name = "', '"'),
    ("Contact: ", "\n"),
    ("?page=", "&"),
    ("'mode' => '", "',"),
]
EXAMPLE_CONTEXTS = [('for example token = "', '"'), ("API_KEY=", " # replace this")]
COMMON_PATHS = ["", "", "src/app.py", "notes.txt"]
PATHS_BY_LABEL = {
    True: [*COMMON_PATHS, ".env", "config/prod.yaml"],
    False: [*COMMON_PATHS, "docs/setup.md", "deps.lock"],
}


def generate_synthetic_findings(spark: SparkSession, each: int = 12) -> DataFrame:
    """Generate labelled random credentials and look-alikes, with `each` rows per listed template and context pair."""
    specs = [
        (
            CREDENTIALS,
            SECRET_CONTEXTS + NEUTRAL_CONTEXTS + NEUTRAL_CONTEXTS + ASSIGNMENT_CONTEXTS,
            True,
        ),
        (DIGESTS + RANDOM_STRINGS, SECRET_CONTEXTS, True),
        (DIGESTS + RANDOM_STRINGS, IDENTIFIER_CONTEXTS, False),
        (DIGESTS + PLAIN, NEUTRAL_CONTEXTS + ASSIGNMENT_CONTEXTS, False),
        (PLACEHOLDERS, SECRET_CONTEXTS + EXAMPLE_CONTEXTS + NEUTRAL_CONTEXTS, False),
        (PASSWORDS, PASSWORD_CONTEXTS + PASSWORD_CONTEXTS + PASSWORD_CONTEXTS, True),
        (
            QUOTED_PASSWORDS,
            QUOTED_PASSWORD_CONTEXTS
            + QUOTED_PASSWORD_CONTEXTS
            + QUOTED_PASSWORD_CONTEXTS,
            True,
        ),
        (PASSWORDS + SHORT_VALUES, ASSIGNMENT_CONTEXTS + IDENTIFIER_CONTEXTS, False),
        (SHORT_VALUES, SECRET_CONTEXTS, False),
    ]
    rows = [
        {"shape": template, "before": before, "after": after, "is_secret": is_secret}
        for templates, contexts, is_secret in specs
        for template in templates
        for before, after in contexts
    ]
    rows = [row | {"number": index} for index, row in enumerate(rows)]
    df = local_table(
        spark,
        rows,
        "number int, shape string, before string, after string, is_secret boolean",
    )
    df = df.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(each))))
    seed = F.xxhash64("number", "turn")
    # Keep the path a weak signal: one row in four draws it from the opposite label's paths.
    path_label = F.col("is_secret") == (F.pmod(seed, F.lit(4)) > 0)
    path = F.when(
        path_label, _pick_by_hash(_array_literal(PATHS_BY_LABEL[True]), seed)
    ).otherwise(_pick_by_hash(_array_literal(PATHS_BY_LABEL[False]), seed))
    value = _fill_template(F.col("shape"), seed)
    return df.select(
        value.alias("value"), "before", "after", path.alias("path"), "is_secret"
    )


def sample_negative_candidates(
    docs: DataFrame, path: Column, sample_size: int = 10_000
) -> DataFrame:
    """Extract unambiguous negative examples from about `sample_size` documents, sampled by the hash of `text`.

    Only candidates with all letters or no letters, and no preceding keyword such as 'token', qualify. This keeps the
    corpus's secrets out of the training data, so the forest is never trained on the secrets it later detects.
    """
    sample_df = docs.where(
        F.pmod(F.xxhash64("text"), F.lit(docs.count() // sample_size + 1)) == 0
    )
    is_negative = F.col("value").rlike("^(?:[A-Z]?[a-z]+|[^A-Za-z]+)$") & ~F.col(
        "before"
    ).rlike(f"(?i){SECRET_WORDS}|://")
    candidates_df = sample_df.select(F.inline_outer(candidates(F.col("text"), path)))
    return candidates_df.where(is_negative).withColumn("is_secret", F.lit(False))


def _array_literal(items: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(items)), " ")


def _pick_by_hash(items: Column, *seeds: Column) -> Column:
    return F.get(items, F.pmod(F.hash(*seeds), F.size(items)))


def _fill_template(template: Column, seed: Column) -> Column:
    alphabets = F.map_from_arrays(
        _array_literal(ALPHABETS), F.array(*map(_array_literal, ALPHABETS.values()))
    )

    def expand_token(token: Column, index: Column) -> Column:
        name, min_count, max_count = (
            F.regexp_extract(token, r"^\{(\w+):(\d+):?(\d*)\}$", group)
            for group in (1, 2, 3)
        )
        min_count = min_count.try_cast("int")
        count = _pick_by_hash(
            F.sequence(min_count, F.coalesce(max_count.try_cast("int"), min_count)),
            seed,
            index,
        )
        items = F.transform(
            F.array_repeat(alphabets[name], count),
            lambda items, i: _pick_by_hash(items, seed, index, i),
        )
        return F.when(name == "", token).otherwise(F.array_join(items, ""))

    return F.array_join(
        F.transform(
            F.regexp_extract_all(template, F.lit(r"\{\w+:[\d:]+\}|[^{]+|\{"), 0),
            expand_token,
        ),
        "",
    )
