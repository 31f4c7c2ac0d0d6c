"""Jobs that change a store, run twice against a copy of the tables."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from repairscope.operators import model
from repairscope.plans import jobs
from repairscope.sources.store import read_table


@pytest.fixture()
def store(sf0001, tmp_path):
    target = str(tmp_path / "store")
    shutil.copytree(sf0001, target)
    for root, dirs, files in os.walk(target):
        for f in files:
            os.chmod(os.path.join(root, f), 0o644)
        os.chmod(root, 0o755)
    return target


def _count(spark, store, name):
    return read_table(spark, store, name).count()


def test_region_upsert_is_idempotent(spark, store):
    before = _count(spark, store, "shop_region")
    first = jobs.upsert_regions_job(spark, store)
    added = first.where("is_new").count()
    assert _count(spark, store, "shop_region") == before + added
    second = jobs.upsert_regions_job(spark, store)
    assert second.where("is_new").count() == 0
    assert _count(spark, store, "shop_region") == before + added


def test_load_appends_and_reports(spark, store):
    shops = _count(spark, store, "shop")
    appended = jobs.load_listings_job(spark, store)
    assert _count(spark, store, "shop") == shops + appended.count()
    report = read_table(spark, store, "load_report").first()
    assert report.shops_appended == appended.count()
    assert report.rows_landed == report.rows_dropped + report.shops_appended
    assert read_table(spark, store, "shop").select("shop_id").distinct().count() == shops + appended.count()


def test_tagging_twice_adds_nothing(spark, store):
    links = _count(spark, store, "shop_brand")
    new = jobs.tag_brands_job(spark, store).count()
    assert _count(spark, store, "shop_brand") == links + new
    assert jobs.tag_brands_job(spark, store).count() == 0
    assert _count(spark, store, "shop_brand") == links + new


def test_dedupe_repoints_links(spark, store):
    groups = model.duplicate_shop_groups(read_table(spark, store, "shop")).collect()
    dropped_ids = [i for g in groups for i in g.shop_ids if i != g.keep_shop_id]
    shops = _count(spark, store, "shop")
    jobs.dedupe_job(spark, store)
    assert _count(spark, store, "shop") == shops - len(dropped_ids)
    links = read_table(spark, store, "shop_brand")
    assert links.count() == links.distinct().count()
    assert links.where(F.col("shop_id").isin(dropped_ids)).count() == 0
    jobs.dedupe_job(spark, store)
    assert _count(spark, store, "shop") == shops - len(dropped_ids)


def test_dedupe_stopped_between_its_writes(spark, store, monkeypatch):
    shop = read_table(spark, store, "shop").select("shop_id")
    dangling = read_table(spark, store, "shop_brand").join(shop, "shop_id", "left_anti").count()
    write, written = jobs.write_table, []

    def stop_at_the_second(df, target, name, mode="overwrite"):
        if written:
            raise RuntimeError("stopped")
        written.append(name)
        write(df, target, name, mode)

    monkeypatch.setattr(jobs, "write_table", stop_at_the_second)
    with pytest.raises(RuntimeError):
        jobs.dedupe_job(spark, store)
    monkeypatch.undo()
    jobs.dedupe_job(spark, store)
    shop = read_table(spark, store, "shop").select("shop_id")
    assert read_table(spark, store, "shop_brand").join(shop, "shop_id", "left_anti").distinct().count() <= dangling


def test_natural_key_upsert_twice_changes_nothing(spark, store):
    jobs.upsert_shops_job(spark, store)
    first = sorted(map(tuple, read_table(spark, store, "shop").collect()))
    second = jobs.upsert_shops_job(spark, store)
    assert second.where("action != 'unchanged'").count() == 0
    assert sorted(map(tuple, read_table(spark, store, "shop").collect())) == first


def test_full_refresh(spark, store):
    rebuilt = jobs.full_refresh_job(spark, store)
    shop = read_table(spark, store, "shop")
    assert shop.agg(F.min("shop_id")).first()[0] == 1
    assert shop.count() == rebuilt.count()
    assert read_table(spark, store, "shop_region").agg(F.min("region_id")).first()[0] == 1


def test_json_export_keeps_nulls_and_text(spark, store, tmp_path):
    out = str(tmp_path / "json")
    exported = jobs.export_shop_view_job(spark, store, out)
    lines = [json.loads(l) for f in os.listdir(out) if f.startswith("part-")
             for l in open(os.path.join(out, f), encoding="utf-8")]
    assert len(lines) == exported.count()
    assert all(len(obj) == 11 for obj in lines)
    raw = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out)
                  if f.startswith("part-"))
    assert "\\u" not in raw and "시도" in raw and "null" in raw


def test_manifest_table(spark, store):
    manifest = jobs.download_manifest_job(spark, store)
    written = read_table(spark, store, "download_manifest")
    assert written.count() == manifest.count()
    assert written.where("status != 'ok'").count() > 0
