"""Landed municipal CSV files: scanning, decoding and consolidation.

Files differ in encoding (UTF-8 with or without BOM, or CP949) and in header
order, and some headers are missing or extra.  One Spark CSV read over many
such files would bind columns by position, so each file is decoded and parsed
on its own inside ``mapInPandas``: files are spread over all tasks, each task
streams its file's records out in bounded chunks, and every field is bound by
its header name.  The rows that come out are plain string columns, so all
later cleaning runs as Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairscope.functions import region
from repairscope.operators.cleaning import ADDRESS_HEADERS, ADMIN_HEADERS, with_address, with_region

# Source headers the consolidated table keeps, with their engine names:
# shop name, repair type, road address, lot address, latitude, longitude,
# opening and closing hour, phone and remarks.
SOURCE_FIELDS = {
    "자동차정비업체명": "shop_name",
    "자동차정비업체종류": "repair_type_raw",
    "소재지도로명주소": "road_address",
    "소재지지번주소": "lot_address",
    "위도": "latitude",
    "경도": "longitude",
    "운영시작시각": "open_raw",
    "운영종료시각": "close_raw",
    "전화번호": "phone",
    "비고": "remarks",
}
# Field texts read as missing, besides the empty field.
NA_TOKENS = frozenset(["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A"])

REJECT_EMPTY = "empty"
REJECT_UNDECODABLE = "undecodable"
CHUNK_ROWS = 20_000

_FIELD_NAMES = list(SOURCE_FIELDS.values())
DECODED_SCHEMA = ("path string, row_no long, " + ", ".join(f"{c} string" for c in _FIELD_NAMES)
                  + ", error string")
CONSOLIDATED_COLUMNS = ["path", "source_file", "row_no", "sido", "sigungu", "shop_name", "repair_type_raw",
                        "address", "latitude", "longitude", "open_raw", "close_raw", "phone", "remarks"]


def decode_text(content: bytes | None) -> tuple[str | None, str | None]:
    """(text, rejection reason): UTF-8 with an optional BOM, else CP949."""
    if content is None or len(content) == 0:
        return None, REJECT_EMPTY
    try:
        return bytes(content).decode("utf-8-sig"), None
    except UnicodeDecodeError:
        pass
    try:
        return bytes(content).decode("cp949"), None
    except UnicodeDecodeError:
        return None, REJECT_UNDECODABLE


def _value(v: str) -> str | None:
    return None if v == "" or v in NA_TOKENS else v


def read_records(text: str) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """(header, (row_no, fields) per record) of a CSV text; blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)  # an unclosed quote can make the rest of a file one field
    reader = csv.reader(io.StringIO(text, newline=""))
    return next(reader, []), enumerate(record for record in reader if record)


def parse_records(text: str) -> Iterator[tuple[int, list[str | None]]]:
    """(row_no, values in SOURCE_FIELDS order) per CSV record, bound by the
    file's own header; short records are padded."""
    header, records = read_records(text)
    position: dict[str, int] = {}
    for i, name in enumerate(header):
        position.setdefault(name, i)
    picks = [position.get(h) for h in SOURCE_FIELDS]
    for row_no, record in records:
        yield row_no, [(_value(record[i]) if i is not None and i < len(record) else None) for i in picks]


def field_names(header: list[str]) -> list[str]:
    """One name per column: an empty header is named after its position, a repeated
    one gets the next free number."""
    names, taken = [], set(header)
    for i, name in enumerate(header):
        name = name or f"Unnamed: {i}"
        number, unique = 1, name
        while unique in names or number > 1 and unique in taken:
            unique, number = f"{name}.{number}", number + 1
        names.append(unique)
    return names


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "row_no", *_FIELD_NAMES, "error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            text, error = decode_text(content)
            if error is not None:
                yield pd.DataFrame([[path, None, *([None] * len(_FIELD_NAMES)), error]], columns=columns)
                continue
            chunk = []
            for row_no, values in parse_records(text):
                chunk.append([path, row_no, *values, None])
                if len(chunk) >= CHUNK_ROWS:
                    yield pd.DataFrame(chunk, columns=columns)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)


def csv_files(files: DataFrame) -> DataFrame:
    """Only files whose base name ends in '.csv' count; others are ignored."""
    return files.where(region.is_csv_name(region.base_name(F.col("path"))))


def decode_files(files: DataFrame) -> DataFrame:
    """Records of every landed CSV file as string columns named by engine
    name, plus one error row (null row_no) per rejected file."""
    landed = csv_files(files).select("path", "content")
    return landed.mapInPandas(_decode_batches, DECODED_SCHEMA)


def consolidate(decoded: DataFrame) -> DataFrame:
    """The consolidated table: region from the file name, one merged address,
    administrative columns gone."""
    rows = decoded.where(F.col("error").isNull())
    rows = rows.withColumn("source_file", region.base_name(F.col("path")))
    rows = with_address(with_region(rows))
    return rows.select(*CONSOLIDATED_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Landed CSV files that cannot be loaded, with the reason."""
    errors = decoded.where(F.col("error").isNotNull())
    return errors.select("path", region.base_name(F.col("path")).alias("source_file"),
                         F.col("error").alias("reason"))


def consolidate_source_files(files: DataFrame) -> DataFrame:
    return consolidate(decode_files(files))


def _checked_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"path": batch["path"], "error": [decode_text(content)[1] for content in batch["content"]]})


def _checked_files(files: DataFrame) -> DataFrame:
    """(path, error) per landed CSV file, from its encoding alone."""
    return csv_files(files).select("path", "content").mapInPandas(_checked_batches, "path string, error string")


def rejected_source_files(files: DataFrame) -> DataFrame:
    return rejected(_checked_files(files))


def loadable_files(files: DataFrame) -> DataFrame:
    """(path, source_file) of the landed CSV files that can be loaded, also those without records."""
    return _checked_files(files).where("error is null").select("path", region.base_name(F.col("path")).alias("source_file"))


def _field_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    dropped = {*ADMIN_HEADERS, *ADDRESS_HEADERS}
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            text, error = decode_text(content)
            if error is not None:
                continue
            header, records = read_records(text)
            names = field_names(header)
            while chunk := list(islice(records, CHUNK_ROWS)):
                fields = [{name: value for name, value in zip(names, map(_value, record)) if name not in dropped and value is not None}
                          for _, record in chunk]
                yield pd.DataFrame({"path": path, "row_no": [row_no for row_no, _ in chunk], "fields": fields})


def consolidate_all_columns(files: DataFrame) -> DataFrame:
    """Every record of every loadable file with all its non-null fields by header,
    known or not, except the administrative and source address columns."""
    rows = csv_files(files).select("path", "content").mapInPandas(_field_batches, "path string, row_no long, fields map<string,string>")
    return rows.select("path", region.base_name(F.col("path")).alias("source_file"), "row_no", "fields")


def scan_csv_directory(spark: SparkSession, directory: str) -> DataFrame:
    """One row per ``*.csv`` file directly in ``directory`` as
    (path, modification_time, length, content), zero-byte files included.

    Spark's binaryFile source yields no row for an empty file, so the file
    listing (metadata only) supplies those as rows with empty content.  No
    CSV file at all stops the job."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    scanned = reader.load(directory).select("path", "modificationTime", "length", "content")
    scanned = scanned.withColumnRenamed("modificationTime", "modification_time")
    listed = reader.load(directory).inputFiles()
    if not listed:
        raise FileNotFoundError(f"no CSV files in {directory}")
    # The listing gives URIs (spaces as %20, file:///); the scan gives Hadoop
    # path strings.  Both are compared as Hadoop paths.
    jvm = spark.sparkContext._jvm
    normal = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p)).toString() for p in listed]
    listing = spark.createDataFrame([(p,) for p in normal], "path string")
    empties = listing.join(scanned.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").cast("binary").alias("content"))
    return scanned.unionByName(empties)


def union_by_name(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name: absent columns are null, duplicates
    stay, columns keep their first-seen order."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
