"""Jobs that train and save a model, run inference on unseen rows, and report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.models import failures, ratings, tagging
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def fetch_failure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: str = "2025-03-11",
) -> DataFrame:
    """Predict failures for attempts at or after `train_before`, so that the crawler can throttle a host early."""
    output = Output(spark, output_dir)
    examples = materialize(
        failures.build_examples(Source(spark, input_dir).read("fetch_log"))
    )
    is_training = F.col("ts") < F.lit(train_before).cast("timestamp_ntz")
    model = failures.train(examples.where(is_training))
    output.store_model("failure_model", model)
    predictions = output.publish(
        "failure_chances", failures.predict(model, examples.where(~is_training))
    )
    output.report("failure_model_quality", **failures.evaluate(predictions))
    return predictions


def rating_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for unrated and held-out books from their tags, contributors and publisher."""
    output = Output(spark, output_dir)
    examples = ratings.examples(Source(spark, input_dir).read("book_catalogue"))
    model, mean_rating = ratings.train(examples.where("split = 'train'"))
    model = output.publish("rating_model", model)
    predictions = output.publish(
        "predicted_ratings", ratings.predict(model, examples.where("split != 'train'"))
    )
    output.report("rating_model_quality", **ratings.evaluate(predictions, mean_rating))
    return predictions


def tag_suggestions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Suggest tags for untagged books, and for held-out books to evaluate the model."""
    output = Output(spark, output_dir)
    examples = tagging.examples(Source(spark, input_dir).read("book_catalogue"))
    model = output.publish(
        "tag_model", tagging.train(examples.where("training"), count)
    )
    inference_examples = examples.where("not training")
    suggestions = output.publish(
        "tag_suggestions", tagging.suggest_tags(model, inference_examples, count)
    )
    output.report(
        "tag_model_quality", **tagging.evaluate(suggestions, inference_examples)
    )
    return suggestions
