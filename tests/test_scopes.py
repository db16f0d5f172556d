"""Joint categories and scopes with dates of their own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import END, START, frame, line, sku
from shelfwise.operators import orders as od
from shelfwise.operators import switching as sw
from shelfwise.operators import switching_periods
from shelfwise.operators.switching_periods import order_switching_by_period
from shelfwise.plans import scopes

DAY = dt.date(2025, 8, 1)


def write_tables(folder, spark, lines):
    """A folder of made-up tables with two categories that belong together and one outside the tree."""
    categories = [dict(cid1="1100", cid1_name="Home", cid2="20", cid2_name="Kitchen", cid3=c, cid3_name=n) for c, n in (("c2", "Pans"), ("c1", "Pots"))]
    tables = {"order_lines": lines, "skus": [sku(1, "c1"), sku(2, "c2"), sku(3, "c9")], "categories": categories}
    for name, rows in tables.items():
        frame(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_orders_of_one_day_switch_between_member_categories(spark, tmp_path):
    lines = [line(1, 11, 1, DAY, 30.0, cid3="c1", hour=9), line(1, 12, 2, DAY, 10.0, cid3="c2", hour=9), line(1, 13, 3, DAY, 5.0, cid3="c9")]
    folder = write_tables(tmp_path, spark, lines)
    found = scopes.merged_category_switching(spark, folder).collect()
    assert found == []  # the second SKU has no next order, so nothing flows to the first
    folder = write_tables(tmp_path / "more", spark, lines + [line(1, 14, 1, DAY, 20.0, cid3="c1", hour=11)])
    found = {(r["src_sku_id"], r["dst_sku_id"]): r for r in scopes.merged_category_switching(spark, folder).collect()}
    assert {pair: r["flow"] for pair, r in found.items()} == {(1, 2): 40.0, (2, 1): 30.0}
    assert (found[1, 2]["merged_cid3"], found[1, 2]["merged_name"]) == ("c1-c2", "Pots-Pans")


def test_scopes_with_own_dates_equal_single_runs(spark):
    lines = frame(spark, "order_lines", [line(u, 100 * u + d, 1 + (u * d) % 3, DAY + dt.timedelta(days=d * 9), 10.0 + d, cid3=f"c{u % 2}")
                                         for u in range(6) for d in range(9)])
    windows = [("first", "c0", DAY, DAY + dt.timedelta(days=40)), ("second", "c0", DAY + dt.timedelta(days=20), END),
               ("both", "c0", START, END), ("both", "c1", START, END)]

    def run(chosen):
        table = spark.createDataFrame(chosen, "scope_id string, cid3 string, start date, end date")
        scoped = od.lines_of_scopes(lines, table).drop("cid3").withColumnRenamed("scope_id", "cid3")
        matrix = sw.order_switching(sw.with_item(sw.usable_lines(scoped)), START)
        return sorted((r["cid3"], r["src_item_id"], r["dst_item_id"], round(r["switching_prob"], 9)) for r in matrix.collect())

    single = [row for scope in ("both", "first", "second") for row in run([w for w in windows if w[0] == scope])]
    assert len({row[0] for row in single}) == 3 and run(windows) == single


def test_scope_table_is_published_beside_the_matrix(spark, data_root):
    from shelfwise.sources.storage import job_folder

    root = f"{data_root}/sf0.001"
    matrix = scopes.merged_category_switching(spark, root).select("cid1", "cid2").distinct()
    table = spark.read.schema("scope_id string, cid1 string, cid2 string, cid3 string, channel string, level string, description string, item_type string").parquet(
        job_folder(spark, "merged_category_scopes", root))
    assert matrix.join(table, ["cid1", "cid2"], "left_anti").count() == 0
    assert table.filter(F.col("item_type") != "sku").count() == 0


def test_periods_together_equal_each_alone(spark):
    """Made-up lines, some of which were loaded weeks after their order, so that a basket differs between periods."""
    lines = frame(spark, "order_lines", [
        line(u, 100 * u + d, 1 + (u * d + k) % 4, DAY + dt.timedelta(days=d * 9), 10.0 + d + k, cid3=f"c{u % 2}",
             dt_=DAY + dt.timedelta(days=d * 9 + (25 if (u + d + k) % 5 == 0 else 0)))
        for u in range(8) for d in range(9) for k in range(2)])
    periods = [(DAY, DAY + dt.timedelta(days=40)), (DAY + dt.timedelta(days=20), DAY + dt.timedelta(days=70)), (START, END)]
    usable = sw.with_item(sw.usable_lines(od.lines_of_periods(lines, periods)))
    measures = ["raw_flow", "cr", "ci", "final_flow", "switching_prob"]
    found = {}
    for r in order_switching_by_period(usable, len(periods)).collect():
        found.setdefault(r["period"], {})[r["cid3"], r["src_item_id"], r["dst_item_id"]] = r
    for i, (start, end) in enumerate(periods):
        alone = sw.order_switching(sw.with_item(sw.usable_lines(od.valid_order_lines(lines, start, end))), start).collect()
        assert len(alone) == len(found[i]) > 0
        for r in alone:
            pair = r["cid3"], r["src_item_id"], r["dst_item_id"]
            assert [found[i][pair][m] for m in measures] == pytest.approx([r[m] for m in measures])
            before = found[i - 1].get(pair) if i else None
            change = found[i][pair]["prob_change"]
            assert change is None if before is None else change == pytest.approx(r["switching_prob"] - before["switching_prob"])


def test_history_repeats_neither_lines_nor_baskets(spark, tmp_path, monkeypatch):
    lines = [line(u, 10 * u + d, 1, dt.date(2025, 9, 1) + dt.timedelta(days=d), 10.0) for u in range(5) for d in range(4)]
    stored = []
    for module in (sw, switching_periods):
        monkeypatch.setattr(module, "materialize", lambda df: stored.append(df.count()) or df)
    found = scopes.switching_history(spark, write_tables(tmp_path, spark, lines))
    assert found.count() == 7 and stored == [len(lines)]
