"""Ingest jobs over landed municipal files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairscope.operators import model
from repairscope.session import materialize
from repairscope.sources import landed_files
from repairscope.sources.csv_io import write_consolidated_csv
from repairscope.sources.store import SHOP_COLUMNS, read_table, write_table


def consolidate_source_files(spark: SparkSession, store: str) -> DataFrame:
    """Every landed CSV merged into one consolidated table."""
    return landed_files.consolidate_source_files(read_table(spark, store, "source_files"))


def rejected_source_files(spark: SparkSession, store: str) -> DataFrame:
    """Landed CSV files that cannot be loaded, with the reason."""
    return landed_files.rejected_source_files(read_table(spark, store, "source_files"))


class NothingLoaded(RuntimeError):
    """No landed file could be loaded, so nothing was written."""


def consolidate_all_columns(spark: SparkSession, store: str) -> DataFrame:
    """Every record of the landed CSV files with all the fields that its file brings."""
    return landed_files.consolidate_all_columns(read_table(spark, store, "source_files"))


def build_directory_from_files(spark: SparkSession, store: str) -> DataFrame:
    """A searchable, brand-tagged shop directory from the landed files alone."""
    return model.directory_from_records(consolidate_source_files(spark, store), read_table(spark, store, "brand"),
                                        read_table(spark, store, "brand_keyword"))


def _decoded_once(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(consolidated rows, rejected files), both from one saved parse of the files.
    Stops when no file loads."""
    decoded = materialize(landed_files.decode_files(files), "decoded")
    if landed_files.loadable_files(files).isEmpty():
        raise NothingLoaded("no landed file could be loaded")
    return landed_files.consolidate(decoded), landed_files.rejected(decoded)


def run_consolidation(files: DataFrame, csv_path: str, rejects_store: str, single_file: bool = False) -> DataFrame:
    """The consolidation job: write the rejected files aside, and overwrite the
    consolidated CSV (header, UTF-8 with BOM).  Writes nothing when no file loads.

    The CSV is a folder of parts unless ``single_file`` asks for one file, which
    one task then writes."""
    rows, rejected = _decoded_once(files)
    write_table(rejected, rejects_store, "rejected_source_files")
    write_consolidated_csv(rows, csv_path, single_file=single_file)
    return rows


def run_directory_build(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the directory from the source's landed files and write it as the target's
    region, shop and shop-brand tables, with the rejected files and the load's counts.
    Writes nothing when no file loads."""
    rows, rejected = _decoded_once(read_table(spark, source, "source_files"))
    directory = materialize(model.directory_from_records(rows, read_table(spark, source, "brand"),
                                                         read_table(spark, source, "brand_keyword")), "directory")
    counts = directory.agg(F.count(F.lit(1)).alias("shops"), F.count_distinct("region_id").alias("regions"),
                           F.count("brand_id").alias("brand_links"))
    counts = counts.crossJoin(rows.agg(F.count(F.lit(1)).alias("records"))).crossJoin(
        rejected.agg(F.count(F.lit(1)).alias("rejected_files")))
    write_table(rejected, target, "rejected_source_files")
    write_table(directory.select("region_id", "sido", "sigungu").distinct(), target, "shop_region")
    write_table(directory.select(*SHOP_COLUMNS), target, "shop")
    write_table(directory.where("brand_id is not null").select("shop_id", "brand_id"), target, "shop_brand")
    write_table(counts, target, "directory_load")
    return directory
