import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import END, START, frame, line, sku
from shelfwise.operators import switching as sw

D = [dt.date(2025, 8, 1) + dt.timedelta(days=i) for i in range(10)]
A, B, C = 1, 2, 3


def example_lines(spark):
    """Three shoppers; one parent order per basket, so N = 7 (worked example A)."""
    rows = [
        line(1, 11, A, D[0], 30.0), line(1, 11, B, D[0], 10.0), line(1, 12, A, D[1], 20.0),
        line(2, 21, A, D[0], 10.0), line(2, 22, B, D[1], 30.0),
        line(3, 31, C, D[0], 20.0), line(3, 32, A, D[1], 10.0), line(3, 32, B, D[1], 10.0),
        line(3, 33, C, D[2], 40.0),
    ]
    lines = frame(spark, "order_lines", rows)
    skus = frame(spark, "skus", [sku(A), sku(B), sku(C)])
    return sw.with_item(sw.switching_lines(lines, skus, START, END))


def by_pair(df, cols):
    return {(r["src_item_id"], r["dst_item_id"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_worked_example_order_switching(spark):
    out = sw.order_switching(example_lines(spark), START)
    got = by_pair(out, ["raw_flow", "cr", "ci", "final_flow", "switching_prob"])
    expected = {
        (A, A): (45, 0, 0, 45, 0.411456),
        (A, B): (40, 0.014328, -0.152941, 34.367825, 0.314241),
        (A, C): (30, 0, 0, 30, 0.274304),
        (B, A): (15, 0.014328, -0.152941, 12.887934, 0.300503),
        (B, C): (30, 0, 0, 30, 0.699497),
        (C, A): (20, 0, 0, 20, 0.5),
        (C, B): (20, 0, 0, 20, 0.5),
    }
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert got[k] == pytest.approx(vals, abs=1e-6)


@pytest.mark.parametrize("limits, pairs", [
    ({}, {(A, A), (A, B), (A, C), (B, A), (B, C), (C, A), (C, B)}),
    ({"min_orders": 3}, {(A, C), (B, C), (C, A), (C, B)}),
    ({"max_orders": 2}, {(A, A), (A, B), (B, A)}),
    ({"head_share": 0.85}, {(A, A), (A, B), (B, A)}),
    ({"min_sales": 50.0}, {(A, A), (A, C), (C, A)}),
    ({"min_weeks": 2}, {(A, A)}),
])
def test_each_limit_of_order_switching(spark, limits, pairs):
    # A guest's order in another week counts for the item, but is no basket.
    guest = frame(spark, "order_lines", [line(-1, 99, A, D[0] + dt.timedelta(days=30), 5.0)])
    lines = example_lines(spark).drop("item_id").unionByName(guest)
    assert set(by_pair(sw.eligible_order_switching(lines, START, **limits), [])) == pairs


def test_theil_and_comp(spark):
    lines = example_lines(spark)
    baskets = sw.basket_table(lines)
    scope = sw.switching_scope(sw.spend_flows(baskets))
    got = {r["user_id"]: (r["theil"], r["comp"]) for r in sw.shopper_concentration(baskets, scope).collect()}
    assert got[1] == pytest.approx((0.589882, -0.348272), abs=1e-6)
    assert got[2] == pytest.approx((0.488140, 0.047411), abs=1e-6)
    assert got[3] == pytest.approx((0.330408, 0.608377), abs=1e-6)


def test_unadjusted_probabilities_sum_to_one_and_raw_flow_sums(spark):
    lines = example_lines(spark)
    out = sw.unadjusted_switching(lines)
    sums = out.groupBy("cid3", "src_sku_id").agg(F.sum("switching_prob").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)
    # One transition's raw flows sum to A + B: u2 moves 10 -> 30.
    flows = sw.spend_flows(sw.basket_table(lines.filter("user_id = 2")))
    assert flows.agg(F.sum("flow")).first()[0] == pytest.approx(40.0)


def test_head_products_boundary(spark):
    rows = [line(1, 1, 1, D[0], 1.0, qty=50.0), line(1, 2, 2, D[0], 1.0, qty=30.0),
            line(1, 3, 3, D[0], 1.0, qty=20.0)]
    lines = frame(spark, "order_lines", rows)
    assert sorted(r["sku_id"] for r in sw.head_products(lines, 0.8).collect()) == [1, 2]
    assert sw.head_products(lines, 0.4).count() == 0


def test_selling_weeks_count_from_start(spark):
    start = dt.date(2025, 7, 1)
    rows = [line(1, i, 9, start + dt.timedelta(days=d), 5.0) for i, d in enumerate([0, 6, 7])]
    out = sw.eligible_items(frame(spark, "order_lines", rows), start, 0.0, 1).first()
    assert out["selling_weeks"] == 2


def test_lift_matches_definition(spark):
    lines = example_lines(spark)
    baskets = sw.basket_table(lines)
    lift = sw.basket_lift(baskets, sw.pair_counts(sw.basket_pairs(baskets)))
    got = {(r["src"], r["dst"]): (r["n_ab"], r["lift"], r["ci"]) for r in lift.collect()}
    assert got[(A, B)] == pytest.approx((2, 7 * 2 / 12, -0.152941), abs=1e-6)
    assert got[(A, B)] == got[(B, A)]


def test_guests_and_bad_lines_drop_out(spark):
    rows = [line(-1, 1, A, D[0], 10.0), line(5, 2, A, D[0], 0.0), line(5, 3, A, D[1], 10.0, qty=0.0),
            line(5, 4, A, D[2], 10.0, valid=False)]
    lines = frame(spark, "order_lines", rows)
    skus = frame(spark, "skus", [sku(A)])
    assert sw.switching_lines(lines, skus, START, END).count() == 0


def test_multi_scope_run_equals_single_scope_runs(spark, data_root):
    from shelfwise.operators import catalogue as cat
    from shelfwise.plans import jobs
    from shelfwise.plans.run import Run

    root = f"{data_root}/sf0.001"
    multi = jobs.subcategory_order_switching(spark, root)
    r = Run(spark, root)
    members = cat.subcategory_members(r.table("sku_attributes"), r.table("skus"), r.end)
    lines = sw.with_item(jobs._switch_lines(r))
    scopes = [(x["cid3"], x["value"]) for x in multi.select("cid3", "value").distinct().limit(3).collect()]
    for cid3, value in scopes:
        one = members.filter((F.col("cid3") == cid3) & (F.col("attr_value") == value))
        single = sw.order_switching(jobs.subcategory_lines(lines, one), r.start, min_sales=0.0, min_weeks=1)
        want = sorted((x["src_item_id"], x["dst_item_id"], round(x["switching_prob"], 9)) for x in single.collect())
        got = sorted((x["src_item_id"], x["dst_item_id"], round(x["switching_prob"], 9))
                     for x in multi.filter((F.col("cid3") == cid3) & (F.col("value") == value)).collect())
        assert got == want


def test_an_item_of_several_orders_of_a_day_is_one_entry(spark):
    day = dt.date(2026, 1, 5)
    lines = sw.with_item(frame(spark, "order_lines", [line(1, 10, 7, day, 1.1), line(1, 11, 7, day, 2.2), line(1, 11, 8, day, 4.0)]))
    basket = sw.basket_table(lines).first()
    assert sorted(tuple(i) for i in basket["items"]) == [(7, 3.3), (8, 4.0)]
    assert sorted(basket["parents"]) == [10, 11] and basket["basket_gross"] == 7.3
