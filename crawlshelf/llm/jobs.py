"""Corpus jobs over the `documents`, `labels`, `benchmark`, `pages` and `embeddings` tables of an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.llm.archives import write_archive
from crawlshelf.llm.filter_audit import audit_filters, compute_document_signals
from crawlshelf.llm.language import train_languages
from crawlshelf.llm.metric_tree import build_metric_forest
from crawlshelf.llm.mixing import (
    MixPlan,
    add_sampling_columns,
    plan_mix,
    assign_cyclic_weights,
)
from crawlshelf.llm.multi_index import build_multi_index
from crawlshelf.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from crawlshelf.llm.pieces import Vocabulary, encode_and_verify
from crawlshelf.llm.quality import add_features, train_ranker
from crawlshelf.llm.repeats import deduplicate_substrings
from crawlshelf.llm.resampling import draw, fit_importance
from crawlshelf.llm.secret_forest import train_forest
from crawlshelf.llm.secret_labels import (
    sample_negative_candidates,
    generate_synthetic_findings,
)
from crawlshelf.llm.templates import extract_main_texts
from crawlshelf.sources.scratch import materialize, unique_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate."""
    texts = extract_main_texts(read_table(spark, input_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_chars", "n_fallback_chars"
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents. The rest are `held_out`."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = train_languages(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sizes, mix = plan_standard_mix(read_table(spark, input_dir, "documents"))
    return mix.allot(sizes).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def plan_standard_mix(docs: DataFrame) -> tuple[DataFrame, MixPlan]:
    """Return sampling columns and a mix plan for 150% of the words: cyclic source weights 5, 2, 1, up to 2 repeats."""
    sizes = materialize(
        add_sampling_columns(docs).select(
            "doc_id", "source", "size", "draw", "preference"
        )
    )
    return sizes, plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_RATIO, MAX_REPEATS
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result for each document."""
    return deduplicate_substrings(
        read_table(spark, input_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the original text."""
    encoded = encode_and_verify(
        read_table(spark, input_dir, "documents"), Vocabulary.load(model_path)
    )
    return encoded.select(
        "doc_id", "token_ids", F.array_size("token_ids").alias("n_tokens"), "intact"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of two thirds of the documents. The rest are `held_out`."""
    features = materialize(
        add_features(read_table(spark, input_dir, "documents")).select(
            "doc_id", "features"
        )
    )
    held_out = _in_fold(1, of=3)
    ranker = train_ranker(
        features, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return ranker.judge(features).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using the multi-index."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return build_multi_index(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), count=20
    )


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, with components quantized to 1/256."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return build_metric_forest(embeddings, scale=256).search(
        embeddings.where("vec_id % 50 = 0"), count=5
    )


def minhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, input_dir, "documents"), SimilarityConfig(percent=85)
    )


def secret_scan(
    spark: SparkSession, input_dir: str, reviewed_path: str | None = None
) -> DataFrame:
    """Detect credentials in each document and return the findings with the redacted text.

    `reviewed_path` is a Parquet table of findings (value, before, after, path, is_secret) used as training data.
    """
    reviewed = spark.read.parquet(reviewed_path) if reviewed_path else None
    scanned = scan_for_secrets(read_table(spark, input_dir, "documents"), reviewed)
    return scanned.select(
        "doc_id", F.size("findings").alias("n_secrets"), "findings", "redacted"
    )


def scan_for_secrets(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """Scan with `source` as the path. Train on `reviewed` if given, else on synthetic data and sampled negatives."""
    path = F.col("source").cast("string")
    findings = reviewed or generate_synthetic_findings(docs.sparkSession).unionByName(
        sample_negative_candidates(docs, path)
    )
    return train_forest(findings).scan(docs, path)


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes per language, across all 120 filter orders."""
    signals = compute_document_signals(read_table(spark, input_dir, "documents"))
    return audit_filters(signals, read_table(spark, input_dir, "labels"))


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to the new directory `output_dir`, deduplicating payloads, and read the records back."""
    archive = write_archive(
        read_table(spark, input_dir, "pages"),
        output_dir or unique_scratch_path(spark, "archive"),
    )
    output_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )
    return archive.records(payloads=False).select(*output_columns)


def importance_resampling(
    spark: SparkSession, input_dir: str, percent: int = 5, seed: int = 42
) -> DataFrame:
    """Weight each document by its similarity to the `benchmark` texts, then sample and rank `percent` of them."""
    docs = read_table(spark, input_dir, "documents")
    weighted = fit_importance(docs, read_table(spark, input_dir, "benchmark")).weigh(
        docs
    )
    return draw(weighted, percent, seed=seed).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(fold))
