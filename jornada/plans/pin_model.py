"""Which map pins activate a driving group: a model over pin and lead features.

Each place gets one feature row built with Spark aggregates: its latest
version's progress, target flag, presenter, map and status, its leads
(distinct leads, key submissions, active leads) and its form answers
(declared implication levels and interests).  A gradient-boosted tree
classifier from Spark ML is trained on the places outside the held-out set
and scores the held-out places; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jornada.plans.leads import IMPLICATION_KEY
from jornada.sources.tables import scan_current

FEATURES = [
    "pct", "target_reached", "target_known", "presenter", "map_id", "published", "is_active",
    "versions", "leads", "leaders", "active_leads", "teams", "answers_high", "answers_leadership",
    "answers_tags_true", "has_landing",
]


def place_labels(places: DataFrame) -> DataFrame:
    """``key_group_activated`` of each place's latest version (ties: true wins); NULL labels dropped."""
    w = Window.partitionBy("id").orderBy(F.col("dt_start").desc_nulls_last(),
                                         F.col("key_group_activated").desc_nulls_last())
    return (
        places.withColumn("__rn", F.row_number().over(w))
        .where((F.col("__rn") == 1) & F.col("key_group_activated").isNotNull())
        .select(F.col("id").alias("place_id"), F.col("key_group_activated").cast("double").alias("label"))
    )


def place_features(spark: SparkSession, src: str) -> DataFrame:
    places = scan_current(spark, src, "place_history")
    # Every column decides ties, so the same rows give the same features.
    w = Window.partitionBy("id").orderBy(F.col("dt_start").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in places.columns])
    latest = places.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(
        F.col("id").alias("place_id"),
        F.coalesce(F.col("completed_percentage").cast("double"), F.lit(-1.0)).alias("pct"),
        F.coalesce(F.col("key_submissions_target_reached").cast("double"), F.lit(0.0)).alias("target_reached"),
        F.col("key_submissions_target_reached").isNotNull().cast("double").alias("target_known"),
        F.coalesce(F.col("presenter_model_id").cast("double"), F.lit(-1.0)).alias("presenter"),
        F.coalesce(F.col("map_id").cast("double"), F.lit(-1.0)).alias("map_id"),
        (F.lower(F.col("status")) == "published").cast("double").alias("published"),
        F.col("active").cast("double").alias("is_active"),
        F.col("landing_id").isNotNull().cast("double").alias("has_landing"),
    )
    versions = places.groupBy(F.col("id").alias("place_id")).agg(F.count("*").cast("double").alias("versions"))
    lh = scan_current(spark, src, "lead_history").where(F.col("place_id").isNotNull())
    lead_f = lh.groupBy("place_id").agg(
        F.count_distinct("id").cast("double").alias("leads"),
        F.count_distinct(F.when(F.col("is_key_submission"), F.col("id"))).cast("double").alias("leaders"),
        F.count_distinct(F.when(F.col("active"), F.col("id"))).cast("double").alias("active_leads"),
        F.count_distinct("team_id").cast("double").alias("teams"),
    )
    ans = scan_current(spark, src, "lead_answers")
    lead_place = lh.select(F.col("id").alias("submission_id"), "place_id").distinct()
    v = F.lower(F.trim(F.col("value")))
    ans_f = ans.join(lead_place, "submission_id").groupBy("place_id").agg(
        F.count_if((F.col("key") == IMPLICATION_KEY) & (v == "high")).cast("double").alias("answers_high"),
        F.count_if((F.col("key") == IMPLICATION_KEY) & (v == "leadership")).cast("double").alias(
            "answers_leadership"),
        F.count_if(F.col("key").startswith("ce_tag_") & v.isin("true", "1")).cast("double").alias(
            "answers_tags_true"),
    )
    f = latest.join(versions, "place_id", "left").join(lead_f, "place_id", "left").join(ans_f, "place_id", "left")
    return f.fillna(0.0, subset=FEATURES)


def is_held_out(place_id):
    """Held-out places: ids divisible by ten."""
    return (place_id % 10) == 0


def pin_activation_model(spark: SparkSession, src: str, seed: int = 7) -> DataFrame:
    """Probability that each held-out labelled place activates a driving group."""
    labels = place_labels(scan_current(spark, src, "place_history"))
    data = place_features(spark, src).join(labels, "place_id")
    train = data.where(~is_held_out(F.col("place_id")))
    test = data.where(is_held_out(F.col("place_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "place_id", vector_to_array("probability")[1].cast("double").alias("probability")
    )
