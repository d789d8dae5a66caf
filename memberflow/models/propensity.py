"""Purchase propensity scoring: the model-based counterpart of the rule-based three-visit alert."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from memberflow.functions.time import DAY_SECONDS, DEFAULT_ZONE, day_start_epoch_seconds
from memberflow.operators.archive import IS_USER, deduplicate_actions
from memberflow.schemas import (
    BROWSE_EVENT,
    ORDER_EVENT,
    PAGE_VISIT_EVENT,
    QUIZ_EVENT,
    VIDEO_VIEW_EVENT,
)
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize, new_temp_path

_ACTION_EVENT_KEYS = {
    "page_visits": PAGE_VISIT_EVENT,
    "orders": ORDER_EVENT,
    "views": VIDEO_VIEW_EVENT,
    "quizzes": QUIZ_EVENT,
    "browses": BROWSE_EVENT,
}

# Aggregates over a user's daily counts, where `age` is 0 for the day before the cutoff. Day counts and
# ratios are used instead of raw event counts, so that resends and shared accounts do not dominate.
_FEATURES = {
    "active_days": "log1p(count(*))",
    "recent_days": "log1p(count_if(age < 14))",
    "page_days": "log1p(count_if(page_visits > 0))",
    "order_days": "log1p(count_if(orders > 0))",
    "idle_days": "log1p(least(min(age), 90))",
    **{
        f"{action_type}_share": f"sum({action_type}) / (sum(actions) + 5)"
        for action_type in _ACTION_EVENT_KEYS
    },
}


def _count_daily_user_actions(archive: DataFrame, cutoff: int) -> DataFrame:
    """Count the actions of each type per user and day before the cutoff."""
    history = deduplicate_actions(
        archive.filter(f"{IS_USER} AND event_time < {cutoff}"),
        "uid",
        "event_time",
        "event_key",
    )
    return history.groupBy(
        "uid", F.expr(f"({cutoff} - 1 - event_time) DIV {DAY_SECONDS} AS age")
    ).agg(
        F.expr("count(*) AS actions"),
        *(
            F.expr(f"count_if(event_key = '{key}') AS {action_type}")
            for action_type, key in _ACTION_EVENT_KEYS.items()
        ),
    )


def _build_features(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.groupBy("uid").agg(
        F.expr("sum(page_visits) AS page_visits"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _FEATURES.items()),
    )


def _build_training_examples(daily_counts: DataFrame, horizon_days: int) -> DataFrame:
    """Build features as of `horizon_days` before the cutoff, labelled by whether the user then purchased."""
    shifted = daily_counts.withColumn("age", col("age") - horizon_days)
    purchasers = (
        shifted.filter("age < 0 AND orders > 0")
        .selectExpr("uid", "1D AS label")
        .distinct()
    )
    labelled = _build_features(shifted.filter("age >= 0")).join(
        purchasers, "uid", "left"
    )
    # Add one all-zero example per class as a prior, so that the fit is well defined even if
    # no user, or every user, purchased.
    prior = daily_counts.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(id AS double) AS label"
    )
    return (
        labelled.select("label", *_FEATURES)
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0)
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: date = date(2024, 4, 15),
    horizon_days: int = 14,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Predict each user's probability of purchasing within `horizon_days` of the start of the cutoff day.

    Only data before the cutoff is read. A logistic regression is trained with labels from the last
    `horizon_days` of history and features from the period before. The model is saved to `output`
    and reloaded for scoring.
    """
    output = output or new_temp_path(spark, "propensity-model")
    archive = read_table(spark, data_dir, "user_actions")
    daily_counts = materialize(
        _count_daily_user_actions(archive, day_start_epoch_seconds(cutoff, zone)),
        "user-days",
    )

    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = materialize(
        _build_training_examples(daily_counts, horizon_days), "examples"
    )
    LogisticRegression(regParam=0.003).fit(assembler.transform(examples)).save(output)

    predictions = LogisticRegressionModel.load(output).transform(
        assembler.transform(_build_features(daily_counts))
    )
    # Round off floating-point noise caused by the order in which tasks sum the gradients.
    score = F.round(vector_to_array("probability")[1], 6)
    return predictions.select("uid", "page_visits", score.alias("score"))
