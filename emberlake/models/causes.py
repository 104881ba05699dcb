"""Train a fire cause classifier on analyst labels and score every detection."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    lit,
    log1p,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from emberlake.functions.dates import utc_date
from emberlake.functions.numbers import total
from emberlake.functions.planar import (
    CELL,
    PIXEL_CELLS_PER_DEGREE,
    TOWN_CELLS_PER_DEGREE,
    grid_cell,
    has_valid_point,
)
from emberlake.layers import silver
from emberlake.models.exposure import count_recent_events_nearby
from emberlake.operators.joins import join_lookup, join_lookups
from emberlake.runtime import checkpoint, scratch_table
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.spatial.land_use import build_parcel_index
from emberlake.spatial.proximity import MAX_LAG_DAYS
from emberlake.workspace import Workspace

log = logging.getLogger(__name__)

# Land use classes in the parcel layer.
LAND_USES = ("cropland", "forest", "grassland", "built_up", "industrial", "wetland")

FEATURES = (
    "frp",
    "bright_ti4",
    "night",
    "days_hot",
    "night_share",
    "fires_that_day",
    "fires_that_day / fires_ever",
    "power_that_day",
    "events_nearby",
    *(f"land_use = '{use}'" for use in LAND_USES),
)

_TRAINING_ROWS_PER_TASK = 20_000


def with_review_labels(
    detections: DataFrame, reviews: DataFrame, train_before: datetime
) -> DataFrame:
    """Add each detection's latest ``reviewed_cause`` and its ``split``: train, test or unlabelled.

    The split is time-based so that pixels from the same fire don't leak between train and test.
    """
    grouped_reviews = reviews.dropna(subset=["cause"]).groupBy(*DETECTIONS.key)
    split = (
        when(col("reviewed_cause").isNull(), "unlabelled")
        .when(col("acq_datetime") < train_before, "train")
        .otherwise("test")
    )
    latest_labels = grouped_reviews.agg(
        max_by("cause", "review_id").alias("reviewed_cause")
    )
    return join_lookup(detections, latest_labels, DETECTIONS.key).withColumn(
        "split", split
    )


def with_features(detections: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``features`` to detections with a ``land_use`` column. No feature uses the review labels.

    Features cover pixel measurements, local fire frequency, same-day fire size, land use and
    nearby conflict events. Missing values are imputed as -1. No feature depends on floating-point
    summation order, so training is reproducible.
    """
    pixel_columns = {
        f"pixel_{name}": index
        for name, index in grid_cell(PIXEL_CELLS_PER_DEGREE).items()
    }
    time_columns = {
        "day": utc_date("acq_datetime"),
        "night": (col("daynight") == "N").cast("int"),
    }
    gridded = scratch_table(
        detections.withColumns(
            time_columns | grid_cell(TOWN_CELLS_PER_DEGREE) | pixel_columns
        )
    )
    first_day, last_day = gridded.agg(
        F.min(unix_date("day")) - MAX_LAG_DAYS, F.max(unix_date("day"))
    ).first()
    event_filter = (
        unix_date("event_date").between(lit(first_day), lit(last_day))
        & has_valid_point()
    )
    cell_days = gridded.groupBy(*CELL, "day").agg(
        count("*").alias("fires_that_day"),
        avg(floor(16 * log1p("frp"))).alias("power_that_day"),
    )
    feature_lookups = {
        tuple(pixel_columns): gridded.groupBy(*pixel_columns).agg(
            count_distinct("day").alias("days_hot")
        ),
        CELL: gridded.groupBy(*CELL).agg(
            count("*").alias("fires_ever"), avg("night").alias("night_share")
        ),
        (*CELL, "day"): cell_days.join(
            count_recent_events_nearby(events.filter(event_filter)),
            [*CELL, "day"],
            "left",
        ),
    }
    features_sql = ", ".join(
        f"coalesce(double({feature}), -1D)" for feature in FEATURES
    )
    return join_lookups(gridded, feature_lookups).selectExpr(
        *detections.columns, f"array({features_sql}) AS features"
    )


def predict_causes(examples: DataFrame, seed: int = 42) -> DataFrame:
    """Fit a random forest on the train split and score all rows with ``predicted_cause`` and ``probability``."""
    passthrough_columns = [*DETECTIONS.key, "split", "reviewed_cause"]
    examples = examples.select(*passthrough_columns, "features")
    train = checkpoint(examples.filter(col("split") == "train"))
    class_counts = dict(train.groupBy("reviewed_cause").count().collect())
    causes = sorted(class_counts)
    if len(causes) < 2:
        cause, probability = (causes[0], 1.0) if causes else (None, None)
        constant_prediction = {
            "predicted_cause": lit(cause).cast("string"),
            "probability": lit(probability).cast("double"),
        }
        return examples.select(*passthrough_columns).withColumns(constant_prediction)

    # The forest samples by row position, so partition and sort by key to make training deterministic.
    sorted_train = (
        train.repartition(
            math.ceil(sum(class_counts.values()) / _TRAINING_ROWS_PER_TASK),
            *DETECTIONS.key,
        )
        .sortWithinPartitions(*DETECTIONS.key)
        .withColumn("label", array_position(lit(causes), col("reviewed_cause")) - 1)
        .withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": len(causes)}}
        )
    )
    vectors = {"features": array_to_vector(col("features"))}
    forest = RandomForestClassifier(
        numTrees=12, maxDepth=6, minInstancesPerNode=3, seed=seed
    )
    scored = forest.fit(checkpoint(sorted_train).withColumns(vectors)).transform(
        examples.withColumns(vectors)
    )
    return scored.select(
        *passthrough_columns,
        get(lit(causes), col("prediction").cast("int")).alias("predicted_cause"),
        array_max(vector_to_array(col("probability"))).alias("probability"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row comparing test accuracy with a baseline that predicts the majority training class."""
    is_test = col("split") == "test"
    by_cause = scored.dropna(subset=["reviewed_cause"]).groupBy("reviewed_cause")
    counts = by_cause.agg(
        count_if(col("split") == "train").alias("train"),
        count_if(is_test).alias("test"),
        count_if(is_test & (col("predicted_cause") == col("reviewed_cause"))).alias(
            "right"
        ),
    )
    majority_class = F.max(
        when(col("train") > 0, struct("train", "reviewed_cause", "test"))
    )
    return counts.agg(
        total("train").alias("n_train"),
        total("test").alias("n_test"),
        try_divide(F.sum("right"), F.sum("test")).alias("test_accuracy"),
        majority_class["reviewed_cause"].alias("commonest_cause"),
        try_divide(majority_class["test"], F.sum("test")).alias("commonest_accuracy"),
    )


def fire_cause_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every detection that has a timestamp as conflict, farming, wildfire or industry.

    Predictions are written to ``gold/fire_causes`` and accuracy metrics to ``report/fire_cause_accuracy``.
    """
    workspace = Workspace(spark, data_dir, settings)
    detections = workspace.keyed_detections().select(
        *DETECTIONS.key, "acq_datetime", "frp", "bright_ti4", "daynight"
    )
    detections = build_parcel_index(workspace.parcels()).locate(
        detections.dropna(subset=["acq_datetime"])
    )
    reviewed = with_review_labels(
        detections, workspace.read("fire_reviews"), settings.train_before
    )
    examples = with_features(reviewed, workspace.clean(EVENTS))

    scores_table = workspace.lake.table("gold", "fire_causes")
    accuracy_table = workspace.lake.table("report", "fire_cause_accuracy")
    scores_table.replace(silver.add_build_timestamp(predict_causes(examples)))
    accuracy_table.replace(evaluate(scores_table.read()))
    log.info("fire causes: %s", accuracy_table.read().first().asDict())
    return scores_table.read().drop("_built_at")
