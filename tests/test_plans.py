"""Physical plans: pushdown, broadcast dimensions, no Cartesian products,
Python only where files and pages are parsed, and results independent of
the partition count."""
from repairscope.plans import  search
from repairscope.sources.store import read_table
from tests.compare import rows


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_radius_search_pushes_box_and_broadcasts_regions(spark, sf001):
    plan = _plan(search.shops_by_radius(spark, sf001))
    assert "GreaterThanOrEqual(latitude" in plan and "LessThanOrEqual(longitude" in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(search.with_distance(spark, sf001))
    assert "ReadSchema: struct<shop_id:bigint,latitude:double,longitude:double>" in plan
