"""Speed limit prediction for roads with no tagged limit.

The baseline is the median limit of the road's class. A ridge regression on its other tags and its geometry adds
a correction. Limits are posted in fixed increments, so the correction may be rounded to one, or disabled if it
does not clearly reduce the error on a validation split. The final model is fitted on all training roads.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    median,
    pmod,
    rint,
    transform,
    xxhash64,
)

from tallyway.functions.tags import first_value
from tallyway.models.features import collect_sparse_vector
from tallyway.operators.roads.geometry import compute_segment_lengths
from tallyway.operators.roads.network import filter_highways
from tallyway.operators.routing.profiles import parse_max_speed
from tallyway.plans.concurrent import run_concurrently
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import find_hot_keys, salted_join

MAX_FEATURES = 2048
MIN_ROADS_PER_FEATURE = 10
MAX_RESIDUAL_KMH = 40.0
ROUNDING_STEPS_KMH = (1, 5, 10)
MIN_GAIN = 0.05


def extract_speed_features(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return each road's `road_class`, nullable `stated_kmh` and features (`traits`), which exclude `maxspeed` tags."""
    feature_tags = F.filter("tags", lambda tag: ~tag.k.startswith("maxspeed"))
    roads = filter_highways(ways).select(
        "way_id",
        first_value("highway").alias("road_class"),
        parse_max_speed().alias("stated_kmh"),
        transform(feature_tags, lambda tag: concat_ws("=", tag.k, tag.v)).alias(
            "traits"
        ),
    )
    length_stats = {"length": F.sum("metres"), "spacing": avg("metres")}
    length_buckets = array(
        *(
            concat(lit(f"{name}~e^"), floor(log1p(stat)))
            for name, stat in length_stats.items()
        )
    )
    geometry_features = (
        compute_segment_lengths(nodes, ways)
        .groupBy("way_id")
        .agg(array_compact(length_buckets).alias("shape"))
    )
    features = array_union("traits", coalesce("shape", array()))
    return (
        roads.distinct()
        .join(geometry_features, "way_id", "left")
        .withColumn("traits", features)
        .drop("shape")
    )


def _explode_known_features(roads: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode each road's features and keep those in `vocabulary`, whose `n_roads` counts identify hot keys."""
    exploded = roads.withColumn("trait", explode("traits")).drop("traits")
    return salted_join(
        exploded, vocabulary, "trait", find_hot_keys(vocabulary, "trait", "n_roads")
    )


def _with_feature_effect(roads: DataFrame, weights: DataFrame) -> DataFrame:
    """Add an `effect` column with the sum of each road's feature weights."""
    weights_by_road = _explode_known_features(
        roads.select("way_id", "traits"), weights
    ).groupBy("way_id")
    return roads.join(
        weights_by_road.agg(F.sum("weight").alias("effect")), "way_id", "left"
    )


def _rounded_correction(step: int) -> Column:
    return rint(coalesce("effect", lit(0.0)) / step) * step if step else lit(0.0)


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Fit a `weight` for each sufficiently frequent feature. Beyond `MAX_FEATURES`, features share vector indices."""
    feature_counts = (
        examples.select(explode("traits").alias("trait"))
        .groupBy("trait")
        .agg(count("*").alias("n_roads"))
    )
    frequent_features = feature_counts.filter(col("n_roads") >= MIN_ROADS_PER_FEATURE)
    indexed_features = stage(
        add_running_totals(
            frequent_features, [xxhash64("trait"), col("trait")], number=lit(1)
        )
    )
    n_features = max(1, min(indexed_features.count, MAX_FEATURES))
    vocabulary = indexed_features.rows.withColumn(
        "column", (col("number") % n_features).cast("int")
    )
    coefficients = np.zeros(n_features)
    entries = (
        _explode_known_features(examples, vocabulary)
        .groupBy("way_id", "residual", "column")
        .count()
    )
    # The solver rejects constant labels. An all-zero row avoids that without affecting the weights.
    entries = entries.union(
        examples.sparkSession.range(1, numPartitions=1).selectExpr(
            "NULL", "0D", "0", "0"
        )
    )
    features = collect_sparse_vector("column", "count", n_features).alias("features")
    vectors = stage(
        entries.groupBy("way_id", "residual").agg(features),
        varied=F.min("residual") < F.max("residual"),
    )
    if vectors.metrics["varied"]:
        regression = LinearRegression(
            labelCol="residual", regParam=0.05, standardization=False, solver="normal"
        )
        coefficients = (
            regression.setFitIntercept(False).fit(vectors.rows).coefficients.toArray()
        )
    vectors.discard()
    return vocabulary.select(
        "trait", "n_roads", lit(coefficients)[col("column")].alias("weight")
    )


@dataclass(frozen=True)
class SpeedModel:
    """A speed limit model that combines per-class medians with a feature-based correction.

    `class_medians` has `road_class` and `median_kmh`, and `weights` has one row per feature. `step` is the
    rounding increment of the correction; 0 disables the correction.
    """

    class_medians: DataFrame
    weights: DataFrame
    overall_kmh: float | None
    step: int

    @classmethod
    def fit(cls, roads: DataFrame) -> "SpeedModel":
        """Fit the model on the rows from `extract_speed_features` that have a speed limit."""
        labelled = roads.filter(isnotnull("stated_kmh"))
        medians = materialize(
            labelled.groupBy("road_class").agg(median("stated_kmh").alias("median_kmh"))
        )
        overall_median = labelled.agg(median("stated_kmh")).first()[0]
        residual = col("stated_kmh") - coalesce("median_kmh", lit(overall_median))
        clipped = greatest(
            least(residual, lit(MAX_RESIDUAL_KMH)), lit(-MAX_RESIDUAL_KMH)
        )
        with_medians = labelled.join(medians, "road_class", "left")
        examples = materialize(
            with_medians.select("way_id", "traits", clipped.alias("residual"))
        )

        is_validation = pmod(xxhash64("way_id"), 4) == 0
        steps = (0, *ROUNDING_STEPS_KMH)
        train_weights, final_weights = run_concurrently(
            roads.sparkSession,
            lambda: _fit_weights(examples.filter(~is_validation)),
            lambda: _fit_weights(examples),
        )
        mae_exprs = (
            avg(F.abs(col("residual") - _rounded_correction(step))) for step in steps
        )
        errors = [
            error or 0.0
            for error in _with_feature_effect(
                examples.filter(is_validation), train_weights
            )
            .agg(*mae_exprs)
            .first()
        ]
        errors[0] *= 1 - MIN_GAIN
        return cls(
            medians, final_weights, overall_median, steps[errors.index(min(errors))]
        )

    def predict(self, roads: DataFrame) -> DataFrame:
        """Add a positive `predicted_kmh`, which is null only if the model had no labelled training data."""
        baseline = coalesce("median_kmh", lit(self.overall_kmh))
        prediction = greatest(baseline + _rounded_correction(self.step), baseline / 2)
        enriched_roads = _with_feature_effect(roads, self.weights).join(
            self.class_medians, "road_class", "left"
        )
        return enriched_roads.select(*roads.columns, prediction.alias("predicted_kmh"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.class_medians.write.parquet(f"{path}/class_medians")
        self.weights.write.parquet(f"{path}/weights")
        settings = json.dumps({"overall_kmh": self.overall_kmh, "step": self.step})
        one_row = self.class_medians.sparkSession.range(1, numPartitions=1)
        one_row.select(lit(settings)).write.text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpeedModel":
        """Load a model written by `save`."""
        settings = json.loads(spark.read.text(f"{path}/settings").first().value)
        return cls(
            spark.read.parquet(f"{path}/class_medians"),
            spark.read.parquet(f"{path}/weights"),
            **settings,
        )


def compute_prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled roads and their mean absolute error."""
    error = F.abs(col("stated_kmh") - col("predicted_kmh"))
    return predictions.agg(
        count(error).alias("n_roads"), avg(error).alias("mean_absolute_error_kmh")
    )
