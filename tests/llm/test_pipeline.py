from collections import Counter

import pytest

import corpus_pipeline
from crawlshelf.llm.pieces import Vocabulary, decode_token_ids
from crawlshelf.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns, frame, prose, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
# Fake credential, used only for testing.
SECRET = "3f9a1c7e5b2d8f4a6c0e9b7d1a3c5e7f9b2d4a6c"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: prose(doc_id, 80) if doc_id % 5 else "### ".join(words(doc_id, 80))
        for doc_id in range(60)
    }
    texts |= {
        61: texts[1],
        62: texts[2] + " more",
        63: f'{prose(63, 80)} token = "{SECRET}"',
        64: prose(64, 30_000),
    }
    texts |= {66: None, 67: "", None: prose(68, 80)}
    rows = [
        (
            doc_id,
            text,
            None,
            "a" if doc_id == 63 else [None, "b", "c"][(doc_id or 0) % 3],
            7,
        )
        for doc_id, text in texts.items()
    ]
    frame(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(30)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    docs = frame(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = with_conflicting_columns(
            docs, "score features kept findings size copies token_ids"
        )
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, _ = stage_outputs

    low_quality_ids = set(range(0, 60, 5))
    assert {row.doc_id for row in filtered} - {
        66,
        67,
    } == texts.keys() - low_quality_ids - {66, 67}
    assert Counter(filtered) - Counter(deduplicated) == Counter(
        row for row in rows if row[0] in (3, 61, 62)
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text == texts[63].replace(
        SECRET, "[SECRET]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert (
        set(mixed) <= set(redacted)
        and Counter(mixed)[changed_row] == max(Counter(mixed).values()) == 2
    )
    decoded = docs.select(
        "doc_id", decode_token_ids("token_ids", Vocabulary.load())
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(
    ("place", "staying"), [*enumerate([[3], [1, 2, 3], [1, 2, 3], [3], [1, 2, 3]])]
)
def test_each_stage_handles_null_and_empty_texts(spark, tmp_path, place, staying):
    frame(spark, [(1, 0), (3, 1)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (3, prose(3, 50), "en", "a", 7),
    ]
    actual = sorted(
        corpus_pipeline.STAGES[place][1](
            spark, frame(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
        ).collect()
    )
    assert sorted({row.doc_id for row in actual}) == staying
    if "token_ids" in actual[0]:
        assert [row.token_ids for row in actual[:2]] == [None, []]
    else:
        assert set(actual) <= set(rows)


def test_handles_empty_inputs(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
