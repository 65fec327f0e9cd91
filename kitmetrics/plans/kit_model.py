"""A learned check on supplied forecasts: predict packed kits per slot and size.

Rows are (week, entity, slot, kit size). The label is the packed kit count
from orders (``production_kits`` summed over dcs, families and rules); the
features are the supplied v2 and v3 forecast kits, the packed kits of the
same slot and size when it was last ordered, the entity's total packed kits in
its previous ordered week, and the entity and size as indicators. A linear
regression (Spark ML, trained on the executors) is fit on every ordered week but
the last ``holdout_weeks`` and scored on all rows, so the held-out weeks show how
well order history and forecasts predict the kits actually packed.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import BASE_VERSION, KIT_SIZES, MAIN_ENTITIES, OTHER_VERSION
from kitmetrics.plans.cpk import slot_kit_counts
from kitmetrics.plans.production import production_kits

KEYS = ["week", "entity", "slot", "recipe_size"]


def kit_features(forecast_lines: DataFrame, slot_orders: DataFrame) -> DataFrame:
    """One row per key with packed kits (label) and the forecast and history features."""
    ordered = production_kits(slot_orders).groupBy(*KEYS).agg(
        F.sum("kit_count").cast("double").alias("ordered_kits"))
    forecasts = slot_kit_counts(forecast_lines).groupBy(*KEYS).agg(
        F.sum(F.when(F.col("version") == BASE_VERSION, F.col("kitcount"))).alias("forecast_v2"),
        F.sum(F.when(F.col("version") == OTHER_VERSION, F.col("kitcount"))).alias("forecast_v3"),
    )
    rows = ordered.join(forecasts, KEYS, "full_outer")
    history = Window.partitionBy("entity", "slot", "recipe_size").orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1)
    per_entity = Window.partitionBy("entity", "week")
    rows = rows.withColumn("prev_ordered", F.last("ordered_kits", True).over(history)).withColumn(
        "entity_week_kits", F.sum("ordered_kits").over(per_entity))
    prev_total = rows.select("entity", "week", "entity_week_kits").distinct().withColumn(
        "prev_entity_kits",
        F.last("entity_week_kits", True).over(Window.partitionBy("entity").orderBy("week").rowsBetween(
            Window.unboundedPreceding, -1)),
    ).drop("entity_week_kits")
    rows = rows.join(prev_total, ["entity", "week"], "left")
    filled = [F.coalesce(F.col(c), F.lit(0.0)).alias(f"f_{c}") for c in
              ("forecast_v2", "forecast_v3", "prev_ordered", "prev_entity_kits")]
    flags = [F.col(c).isNull().cast("double").alias(f"f_{c}_missing") for c in
             ("forecast_v3", "prev_ordered")]
    dummies = [(F.col("entity") == e).cast("double").alias(f"f_entity_{e.lower()}")
               for e in MAIN_ENTITIES]
    dummies += [(F.col("recipe_size") == s).cast("double").alias(f"f_size_{s}") for s in KIT_SIZES]
    return rows.select(*KEYS, "ordered_kits", "forecast_v3", *filled, *flags, *dummies)


def kit_forecast_model(forecast_lines: DataFrame, slot_orders: DataFrame,
                       holdout_weeks: int = 4, reg_param: float = 0.1) -> DataFrame:
    """Predicted against packed and forecast kits per week, entity, slot and size.

    ``split`` is 'train' for fitted weeks, 'holdout' for the last
    ``holdout_weeks`` ordered weeks (by text order) and 'unlabelled' for keys with a
    forecast but no orders, which are scored only.
    """
    features = kit_features(forecast_lines, slot_orders)
    weeks = features.where("ordered_kits is not null").select("week").distinct().withColumn(
        "_recent", F.dense_rank().over(Window.orderBy(F.desc("week"))))
    data = features.join(weeks, "week", "left")
    split = (F.when(F.col("ordered_kits").isNull(), F.lit("unlabelled"))
             .when(F.col("_recent") <= holdout_weeks, F.lit("holdout"))
             .otherwise(F.lit("train")))
    data = data.withColumn("split", split)
    inputs = [c for c in features.columns if c.startswith("f_")]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
    model = LinearRegression(featuresCol="features", labelCol="ordered_kits",
                             regParam=reg_param, maxIter=100).fit(
        assembled.where(F.col("split") == "train"))
    scored = model.transform(assembled)
    return scored.select(
        *KEYS, F.col("forecast_v3").alias("forecast_kits"), "ordered_kits",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_kits"), "split",
    )


def holdout_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error on held-out weeks of the model and of the supplied v3 forecast."""
    held = scored.where(F.col("split") == "holdout")
    return held.agg(
        F.avg(F.abs(F.col("predicted_kits") - F.col("ordered_kits"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce(F.col("forecast_kits"), F.lit(0.0)) - F.col("ordered_kits")))
        .alias("forecast_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
