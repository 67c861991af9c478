"""Behaviour-based bot classification, for events that reports exclude because their bot flag is missing.

The features exclude the flag and the user's groups, id and name. The id and name are only used to group
events by creator, to compute activity rates and other aggregate features.
"""

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.times import as_utc, to_utc_date
from pagetide.models.features import burst_slot, creator_key, safe_log1p
from pagetide.operators.skew import salted_join
from pagetide.schemas import DOUBLE, BOOLEAN, STRING, struct_of
from pagetide.session import run_concurrently, get_shuffle_parallelism
from pagetide.sources.folders import join_path, materialize, create_scratch_folder
from pagetide.sources.journal import new_edition
from pagetide.sources.page_events import load_events, deduplicate_events
from pagetide.sources.parquet import read_parquet

PREDICTION_SCHEMA = struct_of(
    event_id=STRING, actual_bot=BOOLEAN, bot_probability=DOUBLE, predicted_bot=BOOLEAN
)

MAX_EXAMPLES = 1_000_000

# Features are non-negative, so a tree can isolate this sentinel with one split.
_MISSING = -1.0
# Declaring both classes keeps the model binary even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": ["person", "bot"]}}
_SCORE_BINS = 10_000
# Bot and human activity rates differ by far more than this relative error.
_SLOT_COUNT_ERROR = 0.1


def build_bot_features(events: DataFrame) -> DataFrame:
    """Return one row per event with ``event_id``, ``created_at``, ``user_is_bot`` and a ``features`` array."""
    account_age_days = F.datediff(
        to_utc_date("created_at"), to_utc_date("user_registration_dt")
    )
    feature_exprs = {
        "size": safe_log1p(F.col("rev_len")),
        "is_article": F.col("page_namespace") == 0,
        "is_redirect": F.col("page_is_redirect"),
        "is_minor": F.col("rev_minor_edit"),
        "comment_length": safe_log1p(F.length("rev_comment")),
        "title_length": safe_log1p(F.length("page_title")),
        "title_has_digit": F.col("page_title").rlike(r"\d"),
        "edits": safe_log1p(F.col("user_edit_count")),
        "account_age": safe_log1p(account_age_days),
        "edits_per_day": safe_log1p(
            F.try_divide("user_edit_count", account_age_days + 1)
        ),
    }
    feature_cols = [
        expr.cast("float").alias(name) for name, expr in feature_exprs.items()
    ]
    event_features = deduplicate_events(
        events, "created_at", "user_is_bot", creator_key(), burst_slot(), *feature_cols
    )
    event_features = materialize(event_features, "described-events")

    features_to_average = [
        "size",
        "is_redirect",
        "is_minor",
        "title_has_digit",
        "edits",
    ]
    creator_features = event_features.groupBy("creator").agg(
        F.log(F.count("*")).alias("pages"),
        (F.count("*") / F.approx_count_distinct("slot", _SLOT_COUNT_ERROR)).alias(
            "pages_per_slot"
        ),
        F.stddev_pop("size").alias("size_spread"),
        *[F.avg(name).alias(f"usual_{name}") for name in features_to_average],
    )
    features = F.array(
        *[
            F.coalesce(name, F.lit(_MISSING))
            for name in [*feature_exprs, *creator_features.columns[1:]]
        ]
    )
    joined = salted_join(event_features, creator_features, ["creator"])
    return joined.select(
        "event_id",
        "created_at",
        "user_is_bot",
        features.cast("array<float>").alias("features"),
    )


def train(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RandomForestClassificationModel | None:
    """Fit a random forest on labelled feature rows, or return None if there are none.

    Larger inputs are downsampled to about ``max_examples`` rows by hashing the event id. The forest samples
    rows by position, so they are first partitioned and sorted by id to make training deterministic.
    """
    sampled = labelled.filter(
        F.pmod(F.xxhash64("event_id"), F.lit(max(labelled.count(), 1))) < max_examples
    )
    if sampled.isEmpty():
        return None
    ordered = sampled.repartition(
        get_shuffle_parallelism(labelled.sparkSession), "event_id"
    ).sortWithinPartitions("event_id")
    examples = ordered.select(
        array_to_vector("features").alias("features"),
        F.col("user_is_bot")
        .cast(DOUBLE)
        .alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    return RandomForestClassifier(
        numTrees=24, maxDepth=6, minInstancesPerNode=2, seed=1
    ).fit(examples)


def predict(
    model: RandomForestClassificationModel | None, features: DataFrame
) -> DataFrame:
    """Predict each event's bot probability, defaulting to 0.5 if there was no data to train a model."""
    if model is None:
        scored = features.withColumn("bot_probability", F.lit(0.5))
    else:
        scored = model.transform(
            features.withColumn("features", array_to_vector("features"))
        )
        scored = scored.withColumn("bot_probability", vector_to_array("probability")[1])
    is_bot = F.col("bot_probability") >= 0.5
    return scored.select("event_id", "user_is_bot", "bot_probability", is_bot).toDF(
        *PREDICTION_SCHEMA.names
    )


def score_events(events: DataFrame, model_path: str) -> DataFrame:
    """Score events with a saved model. Creator features are computed from ``events``, so pass several days of data."""
    return predict(
        RandomForestClassificationModel.load(model_path), build_bot_features(events)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled predictions: accuracy, precision, recall and ROC AUC."""
    bots = F.col("bots")
    people = F.col("people")
    predicted_bot = F.col("predicted_bot")
    bins = (
        predictions.dropna(subset="actual_bot")
        .groupBy(
            F.floor(F.col("bot_probability") * _SCORE_BINS).alias("bin"), predicted_bot
        )
        .agg(
            F.count_if("actual_bot").alias("bots"),
            F.count_if(~F.col("actual_bot")).alias("people"),
        )
    )
    # The unpartitioned window is safe: it holds one row per bin, regardless of the number of events.
    ranked = bins.withColumn(
        "people_below", F.sum(people).over(Window.orderBy("bin")) - people / 2
    )
    true_positives = F.sum(F.when(predicted_bot, bots).otherwise(0))
    return ranked.agg(
        F.coalesce(F.sum(bots + people), F.lit(0)).alias("labelled_events"),
        F.try_divide(
            F.sum(F.when(predicted_bot, bots).otherwise(people)), F.sum(bots + people)
        ).alias("accuracy"),
        F.try_divide(true_positives, F.sum(F.when(predicted_bot, bots + people))).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum(bots)).alias("recall"),
        F.try_divide(
            F.sum(bots * F.col("people_below")),
            F.sum(bots).cast(DOUBLE) * F.sum(people),
        ).alias("roc_area"),
    )


def predict_bot_flag(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = defaults.TRAIN_BEFORE,
    max_examples: int = MAX_EXAMPLES,
    target: str | None = None,
) -> DataFrame:
    """Train on the labelled events before ``train_before``, and score all other events.

    Writes the ``model``, the ``predictions`` and their ``quality`` metrics to a new edition under ``target``.
    """
    features = materialize(
        build_bot_features(load_events(spark, data_dir)), "bot-features"
    )
    is_training_row = (
        (F.col("created_at") < as_utc(train_before)) & F.col("user_is_bot").isNotNull()
    ).eqNullSafe(True)
    model = train(features.filter(is_training_row), max_examples)
    with new_edition(
        spark, target or create_scratch_folder(spark, "bot-model")
    ) as folder:
        predictions_path = join_path(folder, "predictions")

        def score_and_evaluate() -> None:
            predict(model, features.filter(~is_training_row)).write.parquet(
                predictions_path
            )
            evaluate_predictions(
                read_parquet(spark, predictions_path, PREDICTION_SCHEMA)
            ).write.parquet(join_path(folder, "quality"))

        run_concurrently(
            spark,
            score_and_evaluate,
            lambda: model and model.save(join_path(folder, "model")),
        )
    return read_parquet(spark, predictions_path, PREDICTION_SCHEMA)
