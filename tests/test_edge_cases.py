"""Small made-up tables with answers worked out from the documented rules."""

import json

from pyspark.sql import functions as F

from repairscope.functions.codes import repair_type_code
from repairscope.functions.hours import hour_to_seconds
from repairscope.operators import cleaning, search


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_hours(spark):
    cases = {"09:00": 32400, "9:00": 32400, "900": 32400, "0900": 32400, "9.00": 32400, " 9:00 ": 32400,
             "\t0900　": 32400, "9.30": 34200, "9.3": 32580, "9:3": 32580, "000": 0, "0000": 0,
             "2359": 86340, " 9:5 ": 32700, None: None, "": None, "9": None, "18": None, "24:00": None,
             "2400": None, "9:60": None, "09:00:00": None, "900.0": None, "abc": None, "１２:００": None}
    rows = _one_col(spark, list(cases)).select("v", hour_to_seconds(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_repair_type(spark):
    cases = {"1": 1, "2.0": 2, " 3": 3, "4": 4, "99": 99, "종합": 99, "": 99, None: 99, "  ": 99, "-1.7": -1,
             "N/A": 99, "NaN": 99, "1e99": 99}
    rows = _one_col(spark, list(cases)).select("v", repair_type_code(F.col("v")).alias("c")).collect()
    assert {r.v: r.c for r in rows} == cases


def test_merge_address(spark):
    df = spark.createDataFrame(
        [("a", 1, " \tR ", "L"), ("a", 2, None, " L "), ("a", 3, "nan", "L"), ("a", 4, "None", "L"),
         ("a", 5, "NONE", "L"), ("a", 6, " ", "None"), ("a", 7, "R,\n2", None), ("a", 8, "　", "nan")],
        "source_file string, row_no long, road_address string, lot_address string")
    got = {r.row_no: r.address for r in cleaning.merge_address(df).collect()}
    assert got == {1: "R", 2: "L", 3: "L", 4: "L", 5: "NONE", 6: None, 7: "R,\n2", 8: None}


def test_coordinates_and_region(spark):
    df = spark.createDataFrame(
        [("경기도_구리시_정비.csv", 0, " 37.5 ", "127.1"), ("세종특별자치시_정비.csv", 1, "N/A", "127"),
         ("shops.csv", 2, "0", "0"), ("A__x.csv", 3, "NaN", "1"), ("A_B C_x_y.csv", 4, "127.1", "37.5"),
         ("A_B_.csv.csv", 5, "", "1")],
        "source_file string, row_no long, latitude string, longitude string")
    got = {r.row_no: (r.latitude, r.longitude) for r in cleaning.drop_missing_coordinates(df).collect()}
    assert got == {0: (37.5, 127.1), 2: (0.0, 0.0), 4: (127.1, 37.5)}
    regions = {r.row_no: (r.sido, r.sigungu) for r in cleaning.with_region(df).collect()}
    assert regions == {0: ("경기도", "구리시"), 1: ("세종특별자치시", "세종특별자치시"), 2: ("미분류", "미분류"),
                       3: ("A", ""), 4: ("A", "B C"), 5: ("A", "B")}


def test_open_at_bounds(spark):
    shops = spark.createDataFrame([(1, 32400, 64800), (2, 79200, 21600), (3, None, 64800)],
                                  "shop_id long, open_time int, close_time int")
    shops = shops.withColumns({"sido": F.lit("s"), "sigungu": F.lit("g"), "repair_type_code": F.lit(1)})
    for at, expected in [(32400, [1]), (64800, [1]), (64801, []), (0, [])]:
        assert [r.shop_id for r in search.shops_open_at(shops, at).collect()] == expected


def _routes(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "route_id long, body string")


def _feature(props, kind="Point", coords=(127.0, 37.0)):
    return {"type": "Feature", "geometry": {"type": kind, "coordinates": list(coords)}, "properties": props}


PAGE = """<html><body><div class="gnb"><a onclick="go('home')">home</a></div>
<div id="stdFileListDiv"><ul>
<li><div class="tit"><a onclick="fn_detail('k1','k2')"> A/B <b>x</b> </a></div></li>
<li><div class="tit"><a onclick="fn_detail('')">empty key</a></div></li>
<li><div class="tit"><a onclick="fn_detail()">no key</a></div></li>
<li><div class="tit big"><a>no onclick</a></div></li>
<li><div class="info"><a onclick="fn('z')">not a title</a></div></li>
<li><div class="tit"><a onclick="fn_detail('k3')">C&amp;D</a></div></li>
</ul></div><!-- <a onclick="f('c')">comment</a> --></body></html>"""


def test_relabel_round_trip(spark):
    view = spark.createDataFrame([(1, "s", "g", "n", 1, "a", 1.0, 2.0, 0, 60, "p")],
                                 ", ".join(f"{c} {t}" for c, t in zip(search.SHOP_VIEW_COLUMNS, [
                                     "long", "string", "string", "string", "int", "string", "double", "double",
                                     "int", "int", "string"])))
    korean = search.relabel_to_source_headers(view)
    assert "시도" in korean.columns and "sido" not in korean.columns
    back = search.relabel_from_source_headers(korean.withColumn("sigungu", F.lit(None).cast("string")))
    assert back.columns.count("sigungu") == 1 and back.first().sigungu == "g"


def test_drop_admin_columns_and_union(spark):
    from repairscope.sources.landed_files import union_by_name

    a = spark.createDataFrame([("x", "2020-01-01", "1")], "shop_name string, `사업등록일자` string, area string")
    b = spark.createDataFrame([("y", "R")], "shop_name string, road_address string")
    assert cleaning.drop_admin_columns(a).columns == ["shop_name"]
    merged = union_by_name([a, b])
    assert merged.columns == ["shop_name", "사업등록일자", "area", "road_address"]
    assert merged.count() == 2


def test_scan_csv_directory_keeps_empty_files(spark, tmp_path):
    from repairscope.sources.landed_files import scan_csv_directory

    (tmp_path / "경기도_구리 시_정비.csv").write_bytes("자동차정비업체명\n가게\n".encode("utf-8"))
    (tmp_path / "A_empty.csv").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"x")
    rows = {r.path.rsplit("/", 1)[-1]: r.length for r in scan_csv_directory(spark, str(tmp_path)).collect()}
    assert rows == {"경기도_구리 시_정비.csv": len("자동차정비업체명\n가게\n".encode("utf-8")), "A_empty.csv": 0}
