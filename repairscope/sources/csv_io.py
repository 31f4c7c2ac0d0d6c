"""The consolidated CSV: written with a header and a UTF-8 byte-order mark,
read back as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def write_consolidated_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV under the source headers' names as given.

    Values are written as they are (no trimming), quotes are doubled, and the
    first header carries a byte-order mark so spreadsheet tools read UTF-8.
    By default every partition writes its own part file in parallel;
    ``single_file`` funnels the rows through one writer task to produce one
    file, which only suits outputs of bounded size."""
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("emptyValue", "").csv(path))


def read_consolidated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the consolidated CSV back as UTF-8 strings, quoted newlines
    included, with the byte-order mark removed from the first header."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", "UTF-8").option("inferSchema", False).csv(path))
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def export_json_lines(df: DataFrame, path: str, json_col: str = "json") -> None:
    """Write one JSON object per line from a column of JSON text."""
    df.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)
