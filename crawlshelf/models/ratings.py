"""Ridge regression that predicts a book's score as the sum of contributor, publisher and tag effects.

The model is a table with one coefficient (`effect`) per feature (`trait`), so it scales with the number of contributors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books
from crawlshelf.models.holdout import ANY_BOOK, held_out, traits
from crawlshelf.operators.skew import HotKeys, salted_join
from crawlshelf.sources.local import local_table
from crawlshelf.sources.scratch import materialize, release

FEATURE_FIELDS = ("author", "translator", "publisher", "js_tags")
# L2 regularization strength, equivalent to this many additional books with zero effect.
SHRINKAGE_BOOKS = 3.0
MIDDLE_SCORE = 5.0
ITERATIONS = 8
# Step size multiplier. Any factor below 2 is guaranteed not to increase the loss.
OVER_RELAXATION_FACTOR = 1.6


def examples(catalogue: DataFrame) -> DataFrame:
    """Return each book's features (`traits`), `score` and `split`: 'train', 'test' or 'unrated'."""
    score = books.score(F.col("rating_score")).cast("double")
    split = (
        F.when(score.isNull(), "unrated").when(held_out(), "test").otherwise("train")
    )
    return catalogue.select(
        "book_id",
        split.alias("split"),
        score.alias("score"),
        traits(*FEATURE_FIELDS).alias("traits"),
    )


def train(train_df: DataFrame) -> tuple[DataFrame, float]:
    """Fit the model and return it with the mean training score.

    All effects are updated simultaneously, each towards the mean residual of its books. To avoid overshooting, a
    book's residual is split equally across its fields, and then across the features within each field.
    """
    mean_score = train_df.agg(F.coalesce(F.avg("score"), F.lit(MIDDLE_SCORE))).first()[
        0
    ]
    fields = F.transform("traits", lambda feature: F.substring_index(feature, "=", 1))
    field_sizes = F.transform(
        F.lit(list(FEATURE_FIELDS)),
        lambda name: F.size(F.filter(fields, lambda field: field == name)),
    )
    residual_divisors = F.transform(
        field_sizes, lambda size: size * F.size(F.array_distinct(fields))
    )
    book_features = materialize(
        train_df.withColumn(
            "sharers", F.map_from_arrays(F.lit(list(FEATURE_FIELDS)), residual_divisors)
        )
        .select(
            "book_id",
            (F.col("score") - mean_score).alias("excess"),
            "sharers",
            F.explode("traits").alias("trait"),
        )
        .withColumn("sharers", F.col("sharers")[F.substring_index("trait", "=", 1)])
    )
    hot_keys = HotKeys(book_features, ["trait"])
    effect = F.coalesce("effect", F.lit(0.0))
    effects = materialize(
        local_table(train_df.sparkSession, [], "trait string, effect double")
    )
    step = (F.sum("residual") - SHRINKAGE_BOOKS * F.first(effect)) / (
        F.sum("sharers") + SHRINKAGE_BOOKS
    )
    for _ in range(ITERATIONS):
        residual = (F.first("excess") - F.sum(effect)).alias("residual")
        updated_effects = (
            hot_keys.join(book_features, effects, "left")
            .groupBy("book_id")
            .agg(
                residual,
                F.collect_list(F.struct("trait", "sharers", "effect")).alias("uses"),
            )
            .select("residual", F.inline("uses"))
            .groupBy("trait")
            .agg((F.first(effect) + OVER_RELAXATION_FACTOR * step).alias("effect"))
        )
        previous_effects = effects
        effects = materialize(updated_effects)
        release(previous_effects)
    intercept = local_table(
        train_df.sparkSession,
        [{"trait": ANY_BOOK, "effect": mean_score}],
        "trait string, effect double",
    )
    return effects.union(intercept), mean_score


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    group_cols = ["book_id", "split", "score"]
    book_features = df.select(
        *group_cols, F.explode(F.array_append("traits", ANY_BOOK)).alias("trait")
    )
    predicted = F.greatest(F.least(F.sum("effect"), F.lit(10.0)), F.lit(0.0))
    return (
        salted_join(book_features, model, ["trait"])
        .groupBy(group_cols)
        .agg(predicted.alias("predicted"))
    )


def evaluate(predictions: DataFrame, training_mean: float) -> dict:
    """Compute the test RMSE of the model and of a baseline that always predicts the training mean."""
    estimates = {
        "test_rmse": F.col("predicted"),
        "training_mean_rmse": F.lit(training_mean),
    }
    rmse_cols = [
        F.sqrt(F.avg(F.pow(estimate - F.col("score"), 2))).alias(name)
        for name, estimate in estimates.items()
    ]
    return (
        predictions.agg(F.count("score").alias("test_books"), *rmse_cols)
        .first()
        .asDict()
    )
