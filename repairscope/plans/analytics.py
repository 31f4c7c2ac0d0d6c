"""Analytics jobs: entity resolution, approximate counts and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import entities, learning
from repairscope.plans.search import shop_view
from repairscope.sources.store import read_table


def shop_entity_resolution(spark: SparkSession, store: str) -> DataFrame:
    """Shop records grouped into businesses by shared phone or same name nearby."""
    return entities.shop_entity_resolution(read_table(spark, store, "shop"))


def approx_distinct_names_by_region(spark: SparkSession, store: str) -> DataFrame:
    """Approximate distinct shop names per province."""
    return learning.approx_distinct_names_by_region(shop_view(spark, store))


def kmeans_service_areas(spark: SparkSession, store: str) -> DataFrame:
    """Shops partitioned into k-means service areas."""
    return learning.kmeans_service_areas(read_table(spark, store, "shop"))


def predict_repair_type(spark: SparkSession, store: str) -> DataFrame:
    """Predicted repair type for shops stored as unknown."""
    return learning.predict_repair_type(shop_view(spark, store))
