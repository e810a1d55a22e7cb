"""Predict fetch failure probability from the host, the time of day and the worker's recent outcomes on that host."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import times
from crawlshelf.operators.attempts import blocked, succeeded
from crawlshelf.operators.hosts import get_host_attempts
from crawlshelf.operators.running import build_ordered_groups, previous_non_null
from crawlshelf.sources.scratch import materialize

# Exponential decay time constants for earlier outcomes: a short one for bursts and a long one for sustained trends.
DECAY_SECONDS = (20, 300)
OUTCOMES = ("success", "block", "error")
ITERATIONS = 25
# L2 regularization strength, expressed as a number of attempts.
SHRINKAGE_ATTEMPTS = 3.0

_HISTORY_FEATURES = [
    f"{outcome}_{suffix}"
    for outcome in OUTCOMES
    for suffix in (*DECAY_SECONDS, "was_last")
]
_CATEGORICAL_FEATURES = ["host", "kind", "hour"]
FEATURES = [*_CATEGORICAL_FEATURES, *_HISTORY_FEATURES]


def build_examples(log: DataFrame) -> DataFrame:
    """Build the `failed` label and FEATURES for each attempt, using only strictly earlier attempts as history.

    Each attempt appears twice in its (worker, host) timeline: as a feature row and as an outcome row (`is_answer`)
    sorted after all feature rows with the same timestamp. This prevents label leakage from the attempt itself
    or from a simultaneous attempt.
    """
    outcome = F.when(succeeded(), "success").when(blocked(), "block").otherwise("error")
    attempts = materialize(
        get_host_attempts(log, "node", "kind", "ts", outcome.alias("outcome"))
    )
    exploded = attempts.withColumn("is_answer", F.explode(F.lit([False, True])))
    last_outcome_ts = {
        name: previous_non_null(
            F.when(F.col("is_answer") & (F.col("outcome") == name), F.col("ts"))
        )
        for name in OUTCOMES
    }
    timeline = (
        build_ordered_groups(
            exploded, ["node", "host"], ["ts", "is_answer", "event_id"]
        )
        .add(**last_outcome_ts)
        .rows
    )

    history_features = {}
    for name in OUTCOMES:
        age = times.seconds_between(F.col(name), F.col("ts")).cast("double")
        history_features |= {
            f"{name}_{seconds}": F.exp(-age / seconds) for seconds in DECAY_SECONDS
        }
        history_features[f"{name}_was_last"] = F.when(
            F.col(name) == F.greatest(*OUTCOMES), F.exp(-age / DECAY_SECONDS[-1])
        )
    return timeline.where("not is_answer").select(
        "event_id",
        "ts",
        (F.col("outcome") != "success").alias("failed"),
        "host",
        "kind",
        F.hour("ts").cast("string").alias("hour"),
        *(
            F.coalesce(weight, F.lit(0.0)).alias(name)
            for name, weight in history_features.items()
        ),
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression with a weight for each known host.

    Falls back to a constant probability unless both classes are present.
    """
    count, failures = train_df.agg(F.count("*"), F.count_if("failed")).first()
    if failures in (0, count):
        probability = (failures + 1) / (count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {probability}D AS failure_chance FROM __THIS__"
                )
            ]
        )
    name_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("name", "number", "flags")
    )
    # Prefix each value because the encoder rejects empty strings, and a URL without a host produces one.
    prefix_sql = ", ".join(
        f"'=' || {name} AS {name}_name" for name in _CATEGORICAL_FEATURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefix_sql} FROM __THIS__"),
        StringIndexer(inputCols=name_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *_HISTORY_FEATURES], outputCol="features"
        ),
        LogisticRegression(
            regParam=SHRINKAGE_ATTEMPTS / count,
            standardization=False,
            maxIter=ITERATIONS,
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("failed").cast("double"))
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "failure_chance", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("event_id", "failed", "failure_chance")


def evaluate(predictions: DataFrame) -> dict:
    """Return the attempt and failure counts and the ROC AUC, which is None unless both classes are present."""
    count, failures = predictions.agg(F.count("*"), F.count_if("failed")).first()
    labelled = predictions.withColumn("label", F.col("failed").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_chance")
    auc = evaluator.evaluate(labelled) if 0 < failures < count else None
    return {"attempts": count, "failures": failures, "area_under_roc": auc}
