import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crawlshelf.llm.jobs import language_id
from crawlshelf.llm.language import train_languages
from tests.llm.corpus import with_conflicting_columns, frame, stored

LABELLED_TEXT_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the other."),
    ("en", "there is nothing either good or bad"),
    ("en", "there is nothing either good or bad"),
    ("de", "Zwölf Boxkämpfer jagen Viktor quer über den großen Deich"),
    ("de", None),
    ("fr", ""),
    (None, "never learned"),
]


def steps(text, order):
    data = (
        b" " * order
        + re.sub(rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode()).lstrip()
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for context, byte in (
        step for training_text in training_texts for step in steps(training_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in steps(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 5])
def test_code_lengths_match_reference_ppm(spark, order):
    model = train_languages(frame(spark, TRAINING_SAMPLES, LABELLED_TEXT_SCHEMA), order)
    texts = ["the other fox", "", "Über 12 Deiche!", None, "日本語 there", "e"]
    texts_by_lang = {
        name: [text for lang, text in TRAINING_SAMPLES if lang == name]
        for name in ("de", "en")
    }
    assert list(model.trees) == list(texts_by_lang)
    expected = [
        [reference_bits(samples, text, order) for samples in texts_by_lang.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_capped_sample_keeps_all_its_ngrams_and_probabilities_sum_to_one(
    spark, as_if_large
):
    tree = train_languages(
        frame(spark, TRAINING_SAMPLES, LABELLED_TEXT_SCHEMA),
        order=2,
        sample_bytes=3 * 30,
    ).trees["en"]
    assert {ngram.to_bytes(4).lstrip(b"\0")[1:] for ngram in tree.grams.tolist()} in [
        {
            context[start:] + bytes([byte])
            for context, byte in steps(text, 2)
            for start in range(3)
        }
        for _, text in TRAINING_SAMPLES[:2]
    ]
    for context in (b"th", b"e ", b"zz"):
        ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams, 2)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    model = train_languages(
        with_conflicting_columns(
            frame(spark, TRAINING_SAMPLES, LABELLED_TEXT_SCHEMA), "gram count"
        )
    )
    mostly_german = "the other " * 1000 + "über den deich " * 300_000
    texts = [
        None,
        "",
        "12 €!",
        "the other",
        "the other",
        "GROSSEN DEICH",
        mostly_german,
    ]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "lang_pred score"
    )
    predictions = model.identify(docs).select("lang_pred", "score").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "de",
    ]
    assert [round(row.score) for row in predictions] == [0, 0, 0, 1, 1, 1, 1]
    assert model.identify(frame(spark, [])).collect() == []


def test_ties_resolve_to_first_language_alphabetically(spark):
    model = train_languages(
        frame(spark, [("b", "same"), ("a", "same")], LABELLED_TEXT_SCHEMA)
    )
    assert model.identify(frame(spark, [(1, "same")])).first()[2:] == ("a", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    model = train_languages(frame(spark, [], LABELLED_TEXT_SCHEMA))
    assert model.identify(frame(spark, [(1, "some text")])).first()[2:] == ("und", 0.0)


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    predictions = language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
