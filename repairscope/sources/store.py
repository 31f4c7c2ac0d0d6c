"""The stored relational model and raw input tables, one Parquet folder or file
per table under a store directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairscope.session import materialize

# Declared column types of every table the engine reads.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "source_files": [("path", "string"), ("modification_time", "timestamp_ntz"),
                     ("length", "long"), ("content", "binary")],
    "shop_listings": [("source_file", "string"), ("row_no", "long"), ("shop_name", "string"),
                      ("repair_type_raw", "string"), ("road_address", "string"),
                      ("lot_address", "string"), ("latitude", "string"), ("longitude", "string"),
                      ("open_raw", "string"), ("close_raw", "string"), ("phone", "string"),
                      ("registered_on", "string"), ("area", "string"),
                      ("business_status", "string"), ("closed_on", "string"),
                      ("suspended_from", "string"), ("suspended_to", "string"),
                      ("authority_name", "string"), ("authority_phone", "string"),
                      ("as_of_date", "string"), ("remarks", "string"),
                      ("landed_at", "timestamp_ntz")],
    "shop_region": [("region_id", "long"), ("sido", "string"), ("sigungu", "string")],
    "district_area": [("area_id", "long"), ("region_id", "long"), ("boundary", "array<struct<lat:double,lng:double>>")],
    "shop": [("shop_id", "long"), ("shop_name", "string"), ("region_id", "long"),
             ("address", "string"), ("latitude", "double"), ("longitude", "double"),
             ("phone", "string"), ("open_time", "int"), ("close_time", "int"),
             ("repair_type_code", "int")],
    "brand": [("brand_id", "long"), ("brand_name", "string")],
    "brand_keyword": [("brand_id", "long"), ("keyword", "string")],
    "shop_brand": [("shop_id", "long"), ("brand_id", "long")],
    "search_requests": [("request_id", "long"), ("requested_at", "timestamp_ntz"),
                        ("received_at", "timestamp_ntz"), ("lat", "double"), ("lng", "double"),
                        ("radius_m", "int"), ("vehicle", "string"), ("purpose", "string"),
                        ("sido", "string"), ("sigungu", "string")],
    "listing_pages": [("page_id", "long"), ("page_no", "int"),
                      ("fetched_at", "timestamp_ntz"), ("html", "string")],
    "file_responses": [("response_id", "long"), ("file_name", "string"),
                       ("fetched_at", "timestamp_ntz"), ("body", "string")],
    "route_responses": [("route_id", "long"), ("request_id", "long"), ("shop_id", "long"),
                        ("fetched_at", "timestamp_ntz"), ("body", "string")],
}

SHOP_COLUMNS = [name for name, _ in SCHEMAS["shop"]]


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def table_path(store: str, name: str) -> str:
    """A table is ``<store>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Scan one stored table with its declared column types.

    The casts are no-ops when the files already carry the declared types, so
    filters and column pruning still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(store, name))
    if name not in SCHEMAS:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])



def path_kind(spark: SparkSession, path: str) -> str:
    """'dir', 'file' or 'none' for a path on the store's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "none"
    return "dir" if fs.getFileStatus(hpath).isDirectory() else "file"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"could not rename {source} to {target}")


def table_exists(spark: SparkSession, store: str, name: str) -> bool:
    return path_kind(spark, table_path(store, name)) != "none"


def write_table(df: DataFrame, store: str, name: str, mode: str = "overwrite") -> None:
    """Write a table of the model; ``mode`` is Spark's save mode.

    An overwrite is written beside the table and then takes its place by renaming,
    so a stopped job leaves a whole table.  The former one stays beside it, under a
    name that starts with an underscore, until the store's owner removes it.

    A table kept as a single Parquet file is turned into a folder on its
    first append: its rows are saved in the shared checkpoint folder and
    written back together with the new ones."""
    path = table_path(store, name)
    spark = df.sparkSession
    if mode == "append" and path_kind(spark, path) == "file":
        current = materialize(read_table(spark, store, name), f"{name}-copy")
        df = current.unionByName(df.select(*current.columns))
        mode = "overwrite"
    if mode == "overwrite" and path_kind(spark, path) != "none":
        run = uuid.uuid4().hex[:12]
        new, old = (table_path(store, f"_{name}-{part}-{run}") for part in ("new", "old"))
        df.write.parquet(new)
        _rename(spark, path, old)
        _rename(spark, new, path)
    else:
        df.write.mode(mode).parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, id_column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table of a relational store in parallel ranges of its id."""
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def append_jdbc_table(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational store in batches of ``batch_size`` rows per
    round trip, from all partitions in parallel."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.mode("append").jdbc(url, table, properties=props)
