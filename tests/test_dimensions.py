import datetime as dt
from decimal import Decimal

from dinehouse.plans import dimensions as DM
from dinehouse.sources.snapshots import Snapshots
from dinehouse import schemas as S

D = dt.date(2024, 2, 8)


def snaps(spark, **tables):
    frames = {}
    for name in S.SNAPSHOT_TABLES:
        rows = [(*r, D) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, S.snapshot_ddl(name))
    return Snapshots(frames)


def test_product_sku_nesting_sorting_and_empty_children(spark):
    t = "2024-01-01 00:00:00"
    s = snaps(
        spark,
        sku_snap=[("1", t, t, "A", Decimal("5.00"), "c1", "d1"),
                  ("2", t, t, "B", Decimal("6.00"), "c9", "d2"),
                  ("3", t, t, "C", None, None, None)],
        category_snap=[("c1", t, t, "desc", "Cat")],
        dish_snap=[("d1", t, t, None, "Dish 1", "c1"), ("d2", t, t, "x", "Dish 2", "c1")],
        dish_attr_snap=[("a2", t, t, "size", "d1"), ("a1", t, t, "spice", "d1")],
        dish_attr_value_snap=[("v2", t, t, "large", "d1", "a2"), ("v1", t, t, None, "d1", "a2"),
                              ("v1", t, t, None, "d1", "a2")],
    )
    rows = {r.id: r for r in DM.dim_product_sku_full(s, D).collect()}
    attrs = [(a.product_spu_attr_id, a.product_spu_attr_name,
              None if a.attr_values is None else [tuple(v) for v in a.attr_values])
             for a in rows["1"].product_spu_attr]
    # options ascending by id; the option without choices holds one all-null choice
    assert attrs == [("a1", "spice", [(None, None)]), ("a2", "size", [("v1", None), ("v2", "large")])]
    # a dish without options holds one all-null option
    assert [tuple(a) for a in rows["2"].product_spu_attr] == [(None, None, None)]
    assert rows["2"].product_category_name is None  # the SKU's own category is unknown
    # a SKU without a dish has no options at all
    assert rows["3"].product_spu_attr is None and rows["3"].product_spu_name is None


def test_combo_members_sorted_distinct_and_empty(spark):
    t = "2024-01-01 00:00:00"
    s = snaps(
        spark,
        combo_snap=[("g1", t, t, "Duo", Decimal("10.00"), Decimal("9.00")),
                    ("g2", t, t, "Solo", Decimal("5.00"), Decimal("5.00"))],
        combo_sku_snap=[("g1", "20"), ("g1", "100"), ("g1", "20"), ("g1", None)],
    )
    rows = {r.id: r.product_sku_ids for r in DM.dim_product_group_full(s, D).collect()}
    assert rows == {"g1": ["100", "20"], "g2": []}


def test_null_sorts_first_inside_structs(spark):
    got = spark.sql(
        "SELECT sort_array(array(named_struct('a', 'b'), named_struct('a', CAST(NULL AS STRING)),"
        " named_struct('a', 'a'))) AS s"
    ).collect()[0].s
    assert [r.a for r in got] == [None, "a", "b"]
