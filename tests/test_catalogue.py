import datetime as dt

from rows import frame
from shelfwise.operators import catalogue as cat


def tree(spark):
    # Made-up category rows: a placeholder row and one code listed twice.
    rows = [dict(cid1="1", cid1_name="A ", cid2="20", cid2_name="B", cid3="300", cid3_name=" C"),
            dict(cid1="1", cid1_name="A", cid2="10", cid2_name="B2", cid3="300", cid3_name="C2 "),
            dict(cid1="2", cid1_name="D", cid2="30", cid2_name="E", cid3="301", cid3_name="F"),
            dict(cid1="NULL", cid1_name="NULL", cid2="NULL", cid2_name="NULL", cid3="NULL", cid3_name="NULL")]
    return frame(spark, "categories", rows)


def test_clean_tree_keeps_smallest_parent_and_trims(spark):
    got = {r["cid3"]: tuple(r) for r in cat.clean_category_tree(tree(spark)).collect()}
    assert got["300"] == ("300", "C2", "10", "B2", "1", "A", 2)
    assert set(got) == {"300", "301"}


def test_resolve_categories_keeps_order_and_repeats(spark):
    clean = cat.clean_category_tree(tree(spark))
    codes = spark.createDataFrame([("s1", "301-999-300-301")], "scope_id string, cid3_list string")
    r = cat.resolve_categories(codes, clean).first()
    assert r["cid1s"] == "2-0-1-2" and r["cid2s"] == "30-0-10-30"
    assert r["names"] == "F--C2-F"


def test_describe_scopes_adds_brand_twin(spark):
    scopes = spark.createDataFrame([("1", "10", "300", "self", "lvl3", None, "sku")],
                                   "cid1 string, cid2 string, cid3 string, channel string, level string, "
                                   "description string, grain string")
    ids = sorted(r["scope_id"] for r in cat.describe_scopes(scopes).collect())
    assert ids == ["1_10_300_self_lvl3__brand", "1_10_300_self_lvl3__sku"]


def test_merge_categories_rewrites_members_only(spark):
    facts = spark.createDataFrame([("300", "1", "10", 5.0), ("301", "2", "30", 1.0), ("302", "2", "30", 2.0)],
                                  "cid3 string, cid1 string, cid2 string, x double")
    m = spark.createDataFrame([("300", "9", "90", "300-301"), ("301", "9", "90", "300-301")],
                              "member_cid3 string, cid1 string, cid2 string, cid3 string")
    got = sorted(tuple(r) for r in cat.merge_categories(facts, m).select("cid3", "cid1", "cid2", "x").collect())
    assert got == [("300-301", "9", "90", 1.0), ("300-301", "9", "90", 5.0), ("302", "2", "30", 2.0)]


def test_window_columns_fill_missing_dates(spark):
    scopes = spark.createDataFrame([(None, None, dt.date(2017, 7, 15)), (dt.date(2016, 1, 5), dt.date(2016, 12, 31), None)],
                                   "start date, end date, as_of date")
    got = [tuple(r) for r in cat.analysis_window_columns(scopes).select("start", "end").collect()]
    assert got == [(dt.date(2016, 7, 1), dt.date(2017, 6, 30)), (dt.date(2016, 1, 5), dt.date(2016, 12, 31))]


def test_subcategory_filter(spark):
    members = spark.createDataFrame([("c", "v1", 1), ("c", "v2", 2)], "cid3 string, attr_value string, sku_id long")
    facts = spark.createDataFrame([(1,), (2,), (3,)], "sku_id long")
    assert sorted(r[0] for r in cat.filter_subcategory(facts, members, "v1").collect()) == [1]
    assert sorted(r[0] for r in cat.filter_subcategory(facts, members).collect()) == [1, 2]


def test_combine_scopes_files_subcategories_under_parent(spark):
    scopes = spark.createDataFrame([("A", "1", "10", "300", None), ("A4", "1", "10", "300", "A")],
                                   "scope_id string, cid1 string, cid2 string, cid3 string, parent_scope_id string")
    r1 = spark.createDataFrame([("A", 1, 0.5)], "scope_id string, src long, p double")
    r2 = spark.createDataFrame([("A4", 2, 0.25)], "scope_id string, src long, p double")
    got = sorted(tuple(r) for r in cat.combine_scopes([r1, r2], scopes)
                 .select("scope_id", "member_scope_id", "cid3", "src").collect())
    assert got == [("A", "A", "300", 1), ("A", "A4", "300", 2)]


def test_item_map_grains(spark):
    from rows import END, sku
    from shelfwise.operators import switching as sw
    skus = frame(spark, "skus", [sku(1), sku(2)])
    bm = spark.createDataFrame([(1, 7, "Acme")], "sku_id long, brand_id long, brand_name string")
    assert sorted(tuple(r) for r in sw.item_map(skus, END).collect()) == [(1, 1, "sku 1", "sku"), (2, 2, "sku 2", "sku")]
    assert [tuple(r) for r in sw.item_map(skus, END, "brand", bm).collect()] == [(1, 7, "Acme", "brand")]
