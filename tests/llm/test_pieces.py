import os
import random
from functools import cache

import pytest
import sentencepiece

from crawlshelf.llm.jobs import sentencepiece_round_trip
from crawlshelf.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_token_ids,
    encode,
    encode_and_verify,
)
from tests.llm.corpus import with_conflicting_columns, frame, prose, stored


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def tokenize_and_verify(spark, vocabulary, texts):
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]).coalesce(2), "token_ids"
    )
    rows = (
        encode(docs, vocabulary)
        .select("token_ids", decode_token_ids("token_ids", vocabulary).alias("back"))
        .collect()
    )
    assert [row.back for row in rows] == texts
    return [row.token_ids for row in rows]


def test_edge_case_token_ids_match_sentencepiece(spark, vocabulary, library):
    rng = random.Random(0)
    pieces = [piece for piece in vocabulary.pieces if piece]
    texts = [
        "",
        " ",
        "a",
        "a",
        "  two  spaces ",
        "x" + " " * 41 + "y",
        "tab\t\r\n\0",
        "<s></s><0x41>",
        "ﬁ é 12 😀𐍈 梦",
    ]
    texts += ["a" * 300_001, "𐍈é語" * 40_000, prose(1, 100_000)]
    texts += [
        "".join(rng.choices(pieces + [" "] * 3000, k=rng.randrange(40)))
        for _ in range(3000)
    ]
    assert tokenize_and_verify(spark, vocabulary, texts) == library.encode(texts)


def test_round_trip_preserves_nulls_and_whitespace_marker(spark, vocabulary):
    assert tokenize_and_verify(spark, vocabulary, [None, "a▁b", "▁"])[0] is None
    assert tokenize_and_verify(spark, vocabulary, [None]) == [None]
    assert tokenize_and_verify(spark, vocabulary, []) == []


def test_encode_and_verify_marks_edge_case_texts_intact(spark, vocabulary, library):
    docs = with_conflicting_columns(
        frame(spark, [(1, None), (1, ""), (None, " x")]).coalesce(1), "token_ids intact"
    )
    rows = encode_and_verify(docs, vocabulary).select("token_ids", "intact").collect()
    assert rows == [(None, True), ([], True), (library.encode(" x"), True)]


def test_decode_skips_special_and_invalid_ids_and_replaces_malformed_utf8(
    spark, vocabulary, library
):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xF0>")
    ids_df = frame(
        spark,
        [([1, *hello_ids, None, -5, 10**6, 2],), ([*hello_ids, lead_byte_id],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(decode_token_ids("ids", vocabulary)).collect()
    ] == ["hello", "hello�"]


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    scores = {
        " ": -2.5,
        "a": -2.25,
        "b": -3.0,
        "ab": -5.5,
        "ba": -3.5,
        "aab": -6.0,
        " a": -3.25,
        "bb": -6.0,
    }
    vocabulary = Vocabulary(
        [None] * 256 + list(scores),
        [0.0] * 256 + list(scores.values()),
        range(256),
        False,
    )

    @cache
    def best_score(text):
        candidates = (
            score + best_score(text[len(piece) :])
            for piece, score in scores.items()
            if text.startswith(piece)
        )
        return max(candidates, default=0)

    rng = random.Random(0)
    texts = ["bb"] + [
        "".join(rng.choices("aab b", k=rng.randint(1, 30))) for _ in range(200)
    ]
    encodings = tokenize_and_verify(spark, vocabulary, texts)
    assert [
        sum(vocabulary.scores[token_id] for token_id in ids) for ids in encodings
    ] == [best_score(f" {text}") for text in texts]
    assert [vocabulary.pieces[token_id] for token_id in encodings[0]] == [" ", "bb"]


def test_job_matches_sentencepiece(spark, sample_dir, library):
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in stored(sample_dir, "documents")
    }
    rows = sentencepiece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.intact and row.n_tokens == len(row.token_ids) for row in rows)
