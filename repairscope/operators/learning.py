"""Learned and approximate analytics over the shop table: approximate
distinct names, k-means service areas and repair-type prediction, all on
Spark's built-in sketches and MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.functions import geo
from repairscope.functions.codes import UNKNOWN_TYPE
from repairscope.functions.text import strip_ws


def approx_distinct_names_by_region(shops: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per province: an HyperLogLog++ estimate of distinct stripped names
    (relative standard deviation ``rsd``) and the exact row count.  Sketches
    merge map-side, so a province holding most rows never gathers its names."""
    named = shops.where(F.col("shop_name").isNotNull()).select("sido", strip_ws(F.col("shop_name")).alias("name"))
    return named.groupBy("sido").agg(F.approx_count_distinct("name", rsd).alias("names"),
                                     F.count(F.lit(1)).alias("shops"))


# Longitude is scaled by the cosine of this latitude so that k-means, which
# measures Euclidean distance, sees roughly equal metres on both axes.
SCALE_LATITUDE = 36.5


def kmeans_service_areas(shop: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Service areas by k-means over shop locations (MLlib, k-means||
    initialisation).  One row per shop with usable coordinates: its area,
    the area centre and the great-circle metres to it."""
    import math

    usable = shop.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    scale = math.cos(math.radians(SCALE_LATITUDE))
    feats = usable.select("shop_id", "latitude", "longitude",
                          (F.col("longitude") * scale).alias("x"), F.col("latitude").alias("y"))
    assembled = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="area_id").fit(assembled)
    centers = [(i, float(c[0]), float(c[1]) / scale) for i, c in enumerate(model.clusterCenters())]
    center_df = shop.sparkSession.createDataFrame(centers, "area_id int, center_lat double, center_lng double")
    out = model.transform(assembled).join(F.broadcast(center_df), "area_id")
    return out.select("shop_id", "area_id", "center_lat", "center_lng",
                      geo.haversine_m(F.col("latitude"), F.col("longitude"), F.col("center_lat"),
                                      F.col("center_lng")).alias("distance_m"))


def _type_features() -> list:
    """Name character bigrams, province, and hours (with missing flags)."""
    return [
        RegexTokenizer(inputCol="name", outputCol="chars", pattern=".", gaps=False, toLowercase=True),
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        HashingTF(inputCol="bigrams", outputCol="name_tf", numFeatures=1 << 12),
        HashingTF(inputCol="chars", outputCol="char_tf", numFeatures=1 << 10),
        StringIndexer(inputCol="sido", outputCol="sido_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["sido_ix"], outputCols=["sido_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["name_tf", "char_tf", "sido_vec", "open_h", "close_h", "no_hours"],
                        outputCol="features"),
    ]


def _type_inputs(shops: DataFrame) -> DataFrame:
    return shops.select(
        "shop_id", "repair_type_code", F.coalesce(strip_ws(F.col("shop_name")), F.lit("")).alias("name"),
        F.coalesce(F.col("sido"), F.lit("")).alias("sido"),
        F.coalesce(F.col("open_time") / 3600.0, F.lit(0.0)).alias("open_h"),
        F.coalesce(F.col("close_time") / 3600.0, F.lit(0.0)).alias("close_h"),
        F.when(F.col("open_time").isNull() | F.col("close_time").isNull(), 1.0).otherwise(0.0).alias("no_hours"))


# Regularisation strengths tried; the one with the best validation accuracy wins.
REG_GRID = [0.1, 1.0, 10.0]


def fit_repair_type_model(labelled: DataFrame, max_iter: int = 30, seed: int = 5):
    """Multinomial logistic regression of the repair type on name, province
    and hours, with its regularisation chosen on a validation split."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, family="multinomial")
    stages = _type_features() + [
        StringIndexer(inputCol="repair_type_code", outputCol="label", stringOrderType="alphabetAsc"), lr]
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
    search = TrainValidationSplit(estimator=Pipeline(stages=stages), estimatorParamMaps=grid,
                                  evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
                                  trainRatio=0.8, seed=seed)
    return search.fit(_type_inputs(labelled)).bestModel


def _decode_prediction(model, scored: DataFrame) -> DataFrame:
    labels = model.stages[-2].labels
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(int(lab)))])
    best = F.array_max(vector_to_array("probability"))
    return scored.select("shop_id", mapping[F.col("prediction")].cast("int").alias("predicted_type"),
                         best.alias("confidence"))


def predict_repair_type(shops: DataFrame) -> DataFrame:
    """Train on shops with a known type (anything but 99) and predict a type
    for shops stored as unknown, with the model's confidence."""
    known = shops.where(F.col("repair_type_code") != UNKNOWN_TYPE)
    unknown = shops.where(F.col("repair_type_code") == UNKNOWN_TYPE)
    model = fit_repair_type_model(known)
    return _decode_prediction(model, model.transform(_type_inputs(unknown)))


def repair_type_holdout_accuracy(shops: DataFrame, seed: int = 11) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on a 20% hold-out of shops
    with a known type."""
    known = shops.where(F.col("repair_type_code") != UNKNOWN_TYPE)
    train, test = known.randomSplit([0.8, 0.2], seed=seed)
    model = fit_repair_type_model(train)
    pred = _decode_prediction(model, model.transform(_type_inputs(test))).join(
        test.select("shop_id", "repair_type_code"), "shop_id")
    row = pred.agg(F.avg((F.col("predicted_type") == F.col("repair_type_code")).cast("double")).alias("acc")).first()
    majority = (test.groupBy("repair_type_code").count().agg(F.max("count")).first()[0] / max(test.count(), 1))
    return float(row.acc), float(majority)
