"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous stage. All stages except the last return the same columns.
Every stage processes texts without truncation, drops extra columns, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.llm.jobs import read_table, scan_for_secrets, plan_standard_mix
from crawlshelf.llm.mixing import add_sampling_columns
from crawlshelf.llm.near_duplicates import drop_near_duplicates
from crawlshelf.llm.pieces import Vocabulary, encode
from crawlshelf.llm.quality import add_features, train_ranker
from crawlshelf.sources.scratch import materialize, materialize_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`.

    Predictions depend only on the text (null is treated as empty), so duplicates are all kept or all dropped.
    """
    docs = add_features(docs.select(COLUMNS))
    ranker = train_ranker(
        materialize(docs.select("doc_id", "features")),
        read_table(spark, sf_dir, "labels"),
    )
    return ranker.judge(docs).where("predicted = 1").select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the document with the smallest id.

    Documents with no words or no id are never treated as near-duplicates. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute `n_chars` for the redacted texts.

    Documents without credentials, including null and empty texts, are unchanged. No rows are dropped or merged.
    """
    n_chars = F.when(F.size("findings") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned_df = scan_for_secrets(docs.select(COLUMNS))
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. A document sampled twice yields two rows.

    Documents with no words are dropped. Null counts as a separate source, and identical rows are sampled equally often.
    """
    _, mix_plan = plan_standard_mix(docs)
    return mix_plan.take(add_sampling_columns(docs.select(COLUMNS))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece ids, one row per input row. Null text yields null; empty text, an empty array."""
    encoded_df = encode(docs, Vocabulary.load())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.array_size("token_ids").alias("n_tokens"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
