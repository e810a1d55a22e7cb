"""Tests for secret detection and redaction. All credentials here are fake and grant no access."""

import random
import re
import string

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crawlshelf.llm.jobs import secret_scan
from crawlshelf.llm.secret_forest import (
    SecretForest,
    compile_forest,
    features,
    fit_trees,
    train_forest,
)
from crawlshelf.llm.secret_labels import generate_synthetic_findings
from tests.llm.corpus import with_conflicting_columns, frame, prose, stored

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits


def random_string(seed, length, alphabet=ALNUM):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def scan_texts(spark, forest, texts):
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]),
        "findings redacted doc found values scores col",
    )
    return forest.scan(docs).collect()


def test_detects_unseen_secrets(spark, forest):
    cases = [
        case
        for seed in range(25)
        for case in [
            ('so token = "{}" it', random_string(seed, 40, HEX)),
            ("he pasted {} here", "ghp_" + random_string(seed, 36)),
            (
                "use {} today",
                "AKIA" + random_string(seed, 16, string.ascii_uppercase + "234567"),
            ),
            ("export DB_PASSWORD={}\n", random_string(seed, 14)),
            (
                "Authorization: Bearer {}",
                f"eyJ{random_string(seed, 30)}.eyJ{random_string(seed + 50, 60)}.{random_string(seed + 99, 43)}",
            ),
            ("mysql://root:{}@db.example.org/shop", random_string(seed, 12)),
            (
                "file:\n{}\n",
                f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(seed, 640)}\n-----END RSA PRIVATE KEY-----",
            ),
        ]
    ]
    results = scan_texts(
        spark, forest, [template.format(value) for template, value in cases]
    )
    missed = [
        row.redacted
        for row, (template, _) in zip(results, cases)
        if row.redacted != template.format("[SECRET]")
    ]
    assert len(missed) <= 0.03 * len(cases), missed


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("env: DB_PASSWORD={}", "{:.12}"),
        ("user=bob password={} port=5432", "{:.7}"),
        ("db_password" + " " * 50 + '=  "{}"  # set by hand', "{:.12}"),
        ("['password' => '{}', 'host' => 'localhost']", "{:.12}"),
        ('adminPassword := "{}"', '{0:.5}&x={0:.4}; \\"z'),
        ('a_very_long_name_for_the_password="{}"', "{:.12}"),
        ('url = "mysql://root:{}@db.example.org/shop"', "{:.12}"),
        ('note = "he pasted {} here"', "ghp_{}"),
    ],
)
def test_fully_redacts_secrets_in_common_assignment_formats(spark, forest, text, value):
    results = scan_texts(
        spark,
        forest,
        [text.format(value.format(random_string(seed, 36))) for seed in range(20)],
    )
    assert [row.redacted for row in results] == [text.format("[SECRET]")] * 20


def test_features_match_reference_and_compiled_votes_match_fitted_trees(spark):
    findings = generate_synthetic_findings(spark, each=1)
    model = fit_trees(findings, trees=5, depth=6, max_examples=1000)
    features_df = findings.select(
        "value", features(F.struct("value", "before", "after", "path")).alias("f")
    )
    trees = model.trees
    for value, feature_vector, votes in features_df.withColumn(
        "votes", F.expr(compile_forest(model).votes)
    ).collect()[::7]:
        assert (
            votes
            == sum(tree.predict(Vectors.dense(feature_vector)) for tree in trees) / 5
        )
        pairs = list(zip(value, value[1:]))
        counts = [
            sum(
                a.isalnum() and b.isalnum() and a.isdigit() != b.isdigit()
                for a, b in pairs
            ),
            sum(a.islower() and b.isupper() for a, b in pairs),
            sum(a == b for a, b in pairs),
            *(
                sum(map(predicate, value))
                for predicate in (
                    str.isdigit,
                    str.isupper,
                    lambda char: not char.isalnum(),
                )
            ),
        ]
        assert feature_vector[:2] + feature_vector[3:9] == pytest.approx(
            [len(value), len(set(value)), *(count / len(value) for count in counts)]
        )


def test_score_threshold_is_inclusive(spark):
    docs = frame(spark, [(1, "a=b")])
    constant_model = SecretForest("0.5D")
    assert [
        constant_model.scan(docs, threshold=threshold).first().redacted
        for threshold in (0.5, 0.51)
    ] == ["a=[SECRET]", "a=b"]


def test_no_false_positives_on_secret_like_strings(spark, forest):
    texts = [
        'api_key = "your_api_key_here"',
        "password: ********",
        "TOKEN=${ACCESS_TOKEN}",
        "secret = settings.secret",
    ]
    texts += [
        "Donaudampfschifffahrtsgesellschaft",
        "an AbstractSingletonProxyFactoryBean",
        "card 4111111111111111",
    ]
    texts += [
        "see https://example.org/library/2024/how-to-bake-bread",
        "mail: someone.else.42@mail1.example.com",
    ]
    texts += [
        "note: we meet at 12:30",
        "x = 1; mode => 'fast'",
        "password = None",
        "use_token: true",
        "=" * 200_000,
    ]
    texts += [
        "SPDX-License-Identifier: Apache-2.0",
        "-" * 60,
        "call +1-555-0100-2030-4050",
    ]
    texts += [
        f"{prefix} {random_string(seed, 40, HEX)}"
        for seed in range(20)
        for prefix in ("commit", "sha1:")
    ]
    assert [
        row.text
        for row in scan_texts(spark, forest, texts)
        if row.findings or row.redacted != row.text
    ] == []


def test_handles_edge_case_rows(spark, forest):
    secret = random_string(1, 40, HEX)
    line = f'é😀 token = "{secret}" '
    texts = [None, "", line, line, prose(1, 100_000) + " " + line * 3000, "a" * 500_000]
    results = scan_texts(spark, forest, texts)
    assert [row.redacted for row in results] == [
        text and text.replace(secret, "[SECRET]") for text in texts
    ]
    for row in results:
        expected_spans = [
            (match.start(), 40) for match in re.finditer(secret, row.text or "")
        ]
        assert [
            (finding.start, finding.size) for finding in row.findings
        ] == expected_spans and row.doc == row.col == "clutter"
    assert scan_texts(spark, forest, []) == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, forest, sample_dir):
    plan = (
        forest.scan(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.toString())


def test_job_learns_path_feature_from_reviewed_findings(spark, tmp_path):
    reviewed = [
        (
            random_string(seed, 30),
            "key=",
            None,
            ["tests/a.py", ".env"][seed % 2],
            seed % 2 == 1,
        )
        for seed in range(200)
    ]
    frame(
        spark, [*reviewed, (None,) * 5, ("x", "", "", "", None)], FINDINGS_SCHEMA
    ).write.parquet(f"{tmp_path}/reviewed")
    docs = [
        (doc_id, f"key={random_string(999, 30)}", path)
        for doc_id, path in enumerate(["tests/b.py", "prod.env"])
    ]
    frame(spark, docs, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        row[:2]
        for row in secret_scan(spark, tmp_path, f"{tmp_path}/reviewed").collect()
    ) == [(0, 0), (1, 1)]


def test_reports_all_candidates_without_training_labels(spark):
    (row,) = scan_texts(
        spark,
        train_forest(frame(spark, [], FINDINGS_SCHEMA)),
        [f"commit {random_string(0, 40, HEX)}"],
    )
    assert row.redacted == "commit [SECRET]"


def test_job_redacts_only_secret_tokens_in_sample_data(spark, sample_dir):
    """None of the sample's tokens appear in the forest's training data."""
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    expected = {
        doc["doc_id"]: token_pattern.subn("[SECRET]", doc["text"])
        for doc in stored(sample_dir, "documents")
    }
    assert {
        row.doc_id: (row.redacted, row.n_secrets)
        for row in secret_scan(spark, sample_dir).collect()
    } == expected
