"""Detect and redact credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each one on its length, character-class transitions,
dictionary word ratio, document path and surrounding words. The model is trained on labelled findings and compiled to
a single column expression, so a scan is a projection with no shuffle and no Python UDF.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions.columns import evaluate_once, expand_struct
from crawlshelf.sources.scratch import materialize

REDACTION = "[SECRET]"
CONTEXT_CHARS = 48

SECRET_WORDS = "api.?key|auth|bearer|credential|key|pass|private|pwd|secret|token"
PASSWORD_WORDS = "pass|pwd|secret"
# The characters between an assignment operator and its value. No other candidate type starts with any of them.
VALUE_PREFIX = r"""(?>>?[\ \t]*["'`]?)"""
# Matches private keys, URL passwords, assigned values (up to the closing quote, if quoted) and long tokens. Values with
# spaces, URLs and nested assignments are searched for inner candidates instead, unless they are quoted passwords.
CANDIDATE_PATTERN = rf"""(?x) (?<![A-Za-z0-9+/_-]) (?:
      -----BEGIN\ [A-Z\ ]{{0,30}}PRIVATE\ KEY----- [A-Za-z0-9+/=\r\n]*+ (?:-----END\ [A-Z\ ]{{1,45}}-----)?
    | (?<=[:=]) (?![:=]) (?:
          (?<=:) [^\s:/@>"'`]++ (?=@[A-Za-z0-9])
        | (?<=(?i:{PASSWORD_WORDS})\w{{0,20}}\W{{1,60}}) {VALUE_PREFIX} (?<=(["'`])) (?:(?!\1)[^\\\n]|\\.)++ (?=\1)
        | {VALUE_PREFIX} (?!//|[A-Za-z][A-Za-z0-9+.]*+://|-----BEGIN|[\w.-]{{0,40}}?(?i:{SECRET_WORDS})\w{{0,20}}+[:=]) (?:
              (?<=(["'`])) (?:(?!\2)\S)++ (?=\2)
            | (?:[^\s"'`,;&]++|&(?!\w++=))++ ) )
    | (?:[A-Za-z0-9]{{2,4}}+\.)? [A-Za-z0-9+/_-]{{16,}}+ (?:\.[A-Za-z0-9+/_-]{{6,}}+){{0,4}}+ ={{0,2}}+ (?!@)
)"""

# Words that are common in code, configuration and placeholders.
DICTIONARY = """
    access account admin api app application auth base build cache change class client cloud code config content create
    data default demo description development dummy enter env error example factory fake false file get handler here
    home http image index info insert install internal item java key lib list local main manager message name node none
    null object package page password path placeholder private production project public redacted replace request
    response sample secret server service session set settings src string system test text the this todo token true
    type update user usr value version with xxx your
""".split()
HARMLESS_WORDS = r"build|checksum|commit|digest|etag|hash|id\b|integrity|md5|order|revision|sha.?\d|uuid|version"
EXAMPLE_WORDS = "dummy|example|fake|placeholder|replace|sample"
EXAMPLE_PATHS = (
    r"\b(?:docs?|examples?|fixtures?|samples?|tests?)\b|\.(?:lock|md|rst|sum)$"
)
CONFIG_PATHS = (
    r"config|credential|secret|settings|\.(?:env|ini|json|pem|properties|toml|ya?ml)$"
)


def candidates(text: Column, path: Column) -> Column:
    """Extract candidate secrets in text order, as an array of (value, before, after, path) structs."""
    return _split_candidates(
        text, lambda values, gaps: _add_context(values, gaps, path)
    )


def features(finding: Column) -> Column:
    """Build the feature array for a (value, before, after, path) struct."""
    value, before, after, path = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def char_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?:{keywords})\w*\W{{1,8}}(?:is\W{{1,3}})?\z")

    in_url = before.rlike(r"://[^\s:/]*:\z")
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    feature_cols = [
        length,
        F.size(F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)."), 0))),
        match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|[0-9](?=[^0-9])"),
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
        char_ratio("[0-9]+"),
        char_ratio("[A-Z]+"),
        char_ratio("[^A-Za-z0-9]+"),
        char_ratio("[0-9A-Fa-f]+"),
        char_ratio(f"(?i){dictionary_pattern}"),
        path.rlike(f"(?i){EXAMPLE_PATHS}"),
        path.rlike(f"(?i){CONFIG_PATHS}"),
        is_preceded_by(SECRET_WORDS) | in_url,
        is_preceded_by(PASSWORD_WORDS) | in_url,
        is_preceded_by(HARMLESS_WORDS),
        before.rlike(rf"[:=]{VALUE_PREFIX}\z"),
        F.concat_ws(" ", before, after).rlike(rf"(?i)(?<![.@])\b(?:{EXAMPLE_WORDS})\b"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


@dataclass(frozen=True)
class SecretForest:
    """A random forest secret classifier compiled to SQL. Create one with `train_forest`."""

    votes: str
    """SQL expression for the fraction of trees that classify the feature array `f` as a secret."""

    def scan(
        self, docs: DataFrame, path: Column | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace the `findings` column and `redacted`, a copy of `text` with its secrets masked.

        A finding is a candidate that scores at least `threshold`. It holds the zero-based start and size in characters
        and the score, never the secret itself. Null text has no findings and stays null; a null path is treated as
        empty. Each row is scanned independently and in full, so duplicate rows get identical results and empty input
        gives empty output. Other columns pass through unchanged.
        """
        path = F.lit(None).cast("string") if path is None else path

        def featurize_candidates(values: Column, gaps: Column) -> Column:
            feature_arrays = F.transform(_add_context(values, gaps, path), features)
            return F.struct(
                values.alias("values"),
                gaps.alias("gaps"),
                feature_arrays.alias("features"),
            )

        # Each step explodes a single-element array. Otherwise Spark would re-evaluate it at every reference.
        scores = F.expr(f"transform(found.features, f -> {self.votes})")
        scored_df = (
            docs.select(
                F.struct("*").alias("doc"),
                F.explode(
                    F.array(_split_candidates(F.col("text"), featurize_candidates))
                ),
            )
            .toDF("doc", "found")
            .select(
                "doc",
                "found.values",
                "found.gaps",
                F.explode(F.array(scores)).alias("scores"),
            )
        )
        redacted = F.when(F.isnotnull("doc.text"), _redact_text(threshold))
        return expand_struct(
            scored_df, "doc", findings=_select_findings(threshold), redacted=redacted
        )


def train_forest(
    findings: DataFrame, trees: int = 25, depth: int = 11, max_examples: int = 10_000
) -> SecretForest:
    """Train on findings (value, before, after, path, is_secret), hash-sampling up to `max_examples` per class.

    Findings are deduplicated, and those with a null value or label are dropped. If either class is missing, no model
    can be trained and every candidate is classified as a secret.
    """
    return compile_forest(fit_trees(findings, trees, depth, max_examples))


def fit_trees(
    findings: DataFrame, trees: int, depth: int, max_examples: int
) -> RandomForestClassificationModel | None:
    finding = F.struct("value", "before", "after", "path").alias("finding")
    labelled_df = materialize(
        findings.dropna(subset=["value", "is_secret"])
        .select(finding, "is_secret")
        .distinct()
    )
    positive_df, negative_df = (
        labelled_df.where(F.col("is_secret") == label)
        .orderBy(F.xxhash64("finding"))
        .limit(max_examples)
        for label in (True, False)
    )
    if positive_df.isEmpty() or negative_df.isEmpty():
        return None
    sample_df = (
        positive_df.union(negative_df)
        .repartition(1)
        .sortWithinPartitions("finding", "is_secret")
    )
    train_df = materialize(
        sample_df.select(
            features(F.col("finding")).alias("f"), F.col("is_secret").cast("double")
        )
    )
    classifier = RandomForestClassifier(
        labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=0
    )
    return classifier.setFeatureSubsetStrategy("0.4").fit(
        train_df.withColumn("features", array_to_vector("f"))
    )


def compile_forest(model: RandomForestClassificationModel | None) -> SecretForest:
    if model is None:
        return SecretForest("1D")
    votes = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return SecretForest(f"({' + '.join(votes)}) / {model.getNumTrees}")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib decision tree's debug string to a SQL expression."""
    line = next(lines)
    if not (split := re.search(r"feature (\d+) <= (\S+)\)", line)):
        return f"{float(line.split()[-1]):.0f}"
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(f[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"


def _split_candidates(
    text: Column, callback: Callable[[Column, Column], Column]
) -> Column:
    """Split text into n candidate values and the n + 1 gaps around them, and pass both arrays to `callback`."""
    text = F.coalesce(text, F.lit(""))

    def append_value_prefix(gap: Column, match: Column) -> Column:
        return F.concat_ws("", gap, F.regexp_extract(match, f"^{VALUE_PREFIX}", 0))

    def split_on_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        values = F.transform(
            matches, lambda match: F.regexp_replace(match, f"^{VALUE_PREFIX}", "")
        )
        return evaluate_once(
            F.array(values, F.zip_with(gaps, matches, append_value_prefix)),
            lambda pair: callback(pair[0], pair[1]),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_on_matches
    )


def _add_context(values: Column, gaps: Column, path: Column) -> Column:
    def build_candidate(value: Column, index: Column) -> Column:
        preceding = F.get(gaps, index - 1), F.get(values, index - 1), gaps[index]
        suffixes = (F.right(segment, F.lit(8 * CONTEXT_CHARS)) for segment in preceding)
        normalized = F.regexp_replace(F.concat_ws("", *suffixes), r"\h++", " ")
        before = F.right(normalized, F.lit(CONTEXT_CHARS))
        after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
        return F.struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
        )

    return F.transform(values, build_candidate)


def _select_findings(threshold: float) -> Column:
    def add_shifted(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, index: x + F.coalesce(F.get(acc, index - stride), F.lit(0))
        )

    def build_finding(end: Column, index: Column) -> Column:
        size = F.length(F.col("values")[index])
        return F.struct(
            (end - size).alias("start"),
            size.alias("size"),
            F.col("scores")[index].alias("score"),
        )

    # Compute the prefix sum with doubling strides, because every append to an array would copy it.
    segment_lengths = F.transform(
        "values", lambda value, index: F.length(F.col("gaps")[index]) + F.length(value)
    )
    strides = F.filter(
        F.lit([1 << power for power in range(31)]),
        lambda stride: stride < F.size("values"),
    )
    scored_spans = F.transform(
        F.aggregate(strides, segment_lengths, add_shifted), build_finding
    )
    return F.filter(scored_spans, lambda span: span["score"] >= threshold)


def _redact_text(threshold: float) -> Column:
    masked = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(score >= threshold, REDACTION).otherwise(value),
    )
    return F.array_join(
        F.flatten(F.zip_with("gaps", masked, lambda gap, value: F.array(gap, value))),
        "",
    )
