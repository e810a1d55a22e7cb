"""Streaming ingestion into the page store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlshelf.operators.pages import classify
from crawlshelf.streaming.runner import TriggerConfig, StreamJob

CLASSIFIED_PAGE_SCHEMA = "capture_id bigint, url string, kind string, fetched_at timestamp_ntz, body_bytes bigint, verdict string"


def stream_page_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Classify arriving pages and append each once to `classified_pages`, under `shelf=ok` or `shelf=set_aside`."""
    job = StreamJob("page_intake", spark, input_dir, output_dir, checkpoint_dir, pace)
    partition_value = F.when(F.col("verdict") == "ok", "ok").otherwise("set_aside")
    output_path = f"{job.output.path}/classified_pages"

    def build_writer() -> DataStreamWriter:
        pages = classify(job.stream("crawl_pages")).withColumn("shelf", partition_value)
        return (
            pages.writeStream.format("parquet")
            .partitionBy("shelf")
            .option("path", output_path)
        )

    job.run(build_writer)
    return spark.read.schema(CLASSIFIED_PAGE_SCHEMA).parquet(output_path).drop("shelf")
