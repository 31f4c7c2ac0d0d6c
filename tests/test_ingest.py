"""Landed-file decoding against an independent pandas reading, and file round trips."""

import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from repairscope.plans import ingest
from repairscope.sources import landed_files
from repairscope.sources.csv_io import read_consolidated_csv
from repairscope.sources.store import read_table, write_table

NA = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A", ""]
HEADERS = {"자동차정비업체명": "shop_name", "자동차정비업체종류": "repair_type_raw", "소재지도로명주소": "road_address",
           "소재지지번주소": "lot_address", "위도": "latitude", "경도": "longitude", "운영시작시각": "open_raw",
           "운영종료시각": "close_raw", "전화번호": "phone", "비고": "remarks"}


def _pandas_rows(path, content):
    for enc in ("utf-8-sig", "cp949"):
        try:
            text = content.decode(enc)
            break
        except UnicodeDecodeError:
            continue
    else:
        return []
    df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, na_values=NA)
    out = []
    for i, rec in enumerate(df.to_dict("records")):
        out.append((path, i, *[None if pd.isna(rec.get(h, None)) else rec.get(h) for h in HEADERS]))
    return out


def test_decode_matches_pandas(spark, sf0001):
    files = read_table(spark, sf0001, "source_files")
    got = landed_files.decode_files(files).where("error IS NULL").drop("error").toPandas()
    got_rows = sorted(tuple(None if pd.isna(v) else v for v in r) for r in got.itertuples(index=False))
    expected = []
    for r in files.toPandas().itertuples(index=False):
        if r.path.endswith(".csv") and r.length > 0:
            expected.extend(_pandas_rows(r.path, r.content))
    assert got_rows == sorted(expected)


def test_rejections(spark, sf0001):
    got = {r.source_file: r.reason for r in ingest.rejected_source_files(spark, sf0001).collect()}
    assert set(got.values()) <= {"empty", "undecodable"}
    assert "empty" in got.values() and "undecodable" in got.values()
    assert "notes.txt" not in got


def _files(spark, entries):
    return spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in entries],
                                 "path string, length long, content binary")


def test_mixed_files_end_to_end(spark, tmp_path):
    # Made-up municipal files covering the encodings and header shapes.
    header = "자동차정비업체명,위도,경도,소재지도로명주소,소재지지번주소"
    entries = [
        ("/in/경기도_구리시_정비.csv", ("﻿" + header + "\n가게,37.5,127.0, R ,L\n").encode("utf-8")),
        ("/in/세종특별자치시_정비.csv", (header + "\r\n똠방각하,36.5,127.2,,L2\r\n").encode("cp949")),
        ("/in/A_B C_x_y.csv", ("경도,비고,위도,자동차정비업체명\n1,\"a, b\nc\",2,N/A\n").encode("utf-8")),
        ("/in/A__x.csv", (header + "\nx,1,2,nan,None\nx,1,2,nan,None\n").encode("utf-8")),
        ("/in/shops.csv", (header + "\ny,1,2,,\n").encode("utf-8")),
        ("/in/A_header.csv", (header + "\n").encode("utf-8")),
        ("/in/A_empty.csv", b""),
        ("/in/A_bad.csv", b"\xff\xfe\xfa\x80\x81"),
        ("/in/notes.txt", b"anything"),
    ]
    files = _files(spark, entries)
    rows = {(r.source_file, r.row_no): r for r in landed_files.consolidate_source_files(files).collect()}
    assert sorted(rows) == [("A_B C_x_y.csv", 0), ("A__x.csv", 0), ("A__x.csv", 1), ("shops.csv", 0),
                            ("경기도_구리시_정비.csv", 0), ("세종특별자치시_정비.csv", 0)]
    first = rows[("경기도_구리시_정비.csv", 0)]
    assert (first.sido, first.sigungu, first.shop_name, first.address) == ("경기도", "구리시", "가게", "R")
    sejong = rows[("세종특별자치시_정비.csv", 0)]
    assert (sejong.sido, sejong.sigungu, sejong.shop_name, sejong.address) == (
        "세종특별자치시", "세종특별자치시", "똠방각하", "L2")
    odd = rows[("A_B C_x_y.csv", 0)]
    assert (odd.sido, odd.sigungu, odd.shop_name, odd.remarks, odd.latitude, odd.longitude) == (
        "A", "B C", None, "a, b\nc", "2", "1")
    assert rows[("A__x.csv", 0)].sigungu == "" and rows[("A__x.csv", 0)].address is None
    assert (rows[("shops.csv", 0)].sido, rows[("shops.csv", 0)].sigungu) == ("미분류", "미분류")
    reasons = {r.source_file: r.reason for r in landed_files.rejected_source_files(files).collect()}
    assert reasons == {"A_empty.csv": "empty", "A_bad.csv": "undecodable"}

    out = str(tmp_path / "consolidated")
    written = ingest.run_consolidation(files, out, str(tmp_path / "store"))
    raw = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0], "rb").read()
    assert raw.startswith("﻿".encode("utf-8"))
    back = read_consolidated_csv(spark, out)
    assert back.columns == landed_files.CONSOLIDATED_COLUMNS
    assert back.count() == written.count() == 6


def test_nothing_loaded_writes_nothing(spark, tmp_path):
    files = _files(spark, [("/in/A_empty.csv", b""), ("/in/A_bad.csv", b"\xff\xfe\xfa")])
    out = str(tmp_path / "never")
    with pytest.raises(ingest.NothingLoaded):
        ingest.run_consolidation(files, out, str(tmp_path / "store"))
    assert not os.path.exists(out) and not os.path.exists(tmp_path / "store")


def test_very_long_field_loads(spark):
    """Made up for the test: one file whose unclosed quote makes a field of 200,000 characters."""
    header = "자동차정비업체명,비고\n"
    files = spark.createDataFrame([("a/서울_강남_x.csv", bytearray((header + '가,"' + "x" * 200_000).encode())),
                                   ("a/서울_강남_y.csv", bytearray((header + "나,z\n").encode()))], "path string, content binary")
    got = {r.shop_name: len(r.remarks) for r in landed_files.consolidate_source_files(files).collect()}
    assert got == {"가": 200_000, "나": 1}


def test_all_columns_are_kept_by_header(spark):
    """Made up for the test: repeated, empty, unknown and administrative headers."""
    text = "\ufeff위도,x,x,,면적,x.1,소재지도로명주소\n1,a,b,c,9,d,R\n\n2,NA\n"
    files = _files(spark, [("/in/A_B_x.csv", text.encode()), ("/in/A_empty.csv", b""), ("/in/A_header.csv", "x\n".encode()),
                           ("/in/A_none.csv", "면적\n3\n".encode())])
    got = {(r.source_file, r.row_no): r.fields for r in landed_files.consolidate_all_columns(files).collect()}
    assert got == {("A_B_x.csv", 0): {"위도": "1", "x": "a", "x.2": "b", "Unnamed: 3": "c", "x.1": "d"},
                   ("A_B_x.csv", 1): {"위도": "2"}, ("A_none.csv", 0): {}}
    assert {r.source_file for r in landed_files.loadable_files(files).collect()} == {"A_B_x.csv", "A_header.csv", "A_none.csv"}


def test_directory_from_files(spark, tmp_path):
    """Made-up files, of which one can't be loaded."""
    header = "자동차정비업체명,위도,경도,자동차정비업체종류,운영시작시각\n"
    files = _files(spark, [("/b/A_Y_x.csv", (header + "kia one,1,2,2,09:00\nno place,,2,1,\n").encode()),
                           ("/a/A_X_x.csv", (header + "two,3,4,,\n,5,6,1,9\n").encode()), ("/a/A_bad.csv", b"\xff\xfe\xfa")])
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    write_table(files.withColumn("modification_time", F.lit(None).cast("timestamp_ntz")), source, "source_files")
    write_table(spark.createDataFrame([(0, "Kia"), (1, "One")], "brand_id long, brand_name string"), source, "brand")
    write_table(spark.createDataFrame([(1, "one"), (0, "kia"), (7, "two")], "brand_id long, keyword string"), source, "brand_keyword")
    ingest.run_directory_build(spark, source, target)
    rows = ingest.build_directory_from_files(spark, source).orderBy("shop_id").collect()
    assert [(r.shop_id, r.region_id, r.sigungu, r.shop_name, r.repair_type_code, r.open_time, r.brand_id) for r in rows] == [
        (1, 1, "X", "two", 99, None, None), (2, 1, "X", None, 1, None, None), (3, 2, "Y", "kia one", 2, 32400, 0)]
    assert read_table(spark, target, "shop").count() == 3 and read_table(spark, target, "shop_region").count() == 2
    assert [tuple(r) for r in read_table(spark, target, "shop_brand").collect()] == [(3, 0)]
    assert read_table(spark, target, "directory_load").first().asDict() == {
        "shops": 3, "regions": 2, "brand_links": 1, "records": 4, "rejected_files": 1}
