"""Delisting orders and decision trees against plain versions."""

import random
from collections import defaultdict

import pytest

from shelfwise.operators.decision_tree import decision_tree
from shelfwise.operators.delisting import delisting_plan

PAIRS = "cid3 string, src_item_id bigint, dst_item_id bigint, switching_prob double, final_flow double"


def random_matrix(seed):
    """Categories of different size: ``{cid3: {(src, dst): prob}}``, some without anyone who stays."""
    rng = random.Random(seed)
    out = {}
    for c in range(8):
        n = rng.choice([1, 2, 5, 12])
        ids = rng.sample(range(100), n)
        weights = {(i, j): rng.choice([0, 0, 1, 2, 5]) for i in ids for j in ids if c != 3 or i != j}
        totals = {i: sum(w for (a, _), w in weights.items() if a == i) for i in ids}
        out[f"c{c}"] = {(i, j): w / totals[i] for (i, j), w in weights.items() if w}
    return out


def plain_plan(pairs, sales):
    """Step by step, with every loss worked out anew."""
    ids = sorted({i for pair in pairs for i in pair})
    own = {i: pairs.get((i, i), 0) ** 2 for i in ids}
    stay = [i for i in ids if own[i]]
    if not stay:
        return []
    mean = sum(own[i] * sales[i] for i in stay) / sum(sales[i] for i in stay)
    demand, listed, rows = {i: sales[i] for i in ids}, list(ids), []

    def step(i):
        to = {j: pairs.get((i, j), 0) for j in listed if j != i}
        moved = sum(to.values())
        return (demand[i] * (own[i] or mean), {j: w / moved for j, w in to.items()}) if moved else (demand[i], {})

    alone = {i: step(i)[0] for i in ids}
    while listed:
        losses = {i: step(i)[0] for i in listed}
        i = min(i for i in listed if losses[i] <= min(losses.values()) * (1 + 1e-9))
        lost, to = step(i)
        rows.append((i, len(rows) + 1, sales[i], demand[i], lost, alone[i]))
        for j, w in to.items():
            demand[j] += (demand[i] - lost) * w
        listed.remove(i)
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_delisting_order_matches_a_plain_version(spark, seed):
    rng, matrix = random.Random(seed), random_matrix(seed)
    sales = {i: float(rng.choice([5, 5, 10, 10, 20, 37])) for i in range(100)}
    table = spark.createDataFrame([(c, i, j, p, p) for c, pairs in matrix.items() for (i, j), p in pairs.items()], PAIRS)
    sold = spark.createDataFrame([(c, i, s) for c in matrix for i, s in sales.items()], "cid3 string, sku_id bigint, sales double")
    got = defaultdict(list)
    for r in delisting_plan(table, sold).collect():
        got[r["cid3"]].append(tuple(r)[1:])
    for c, pairs in matrix.items():
        want = plain_plan(pairs, sales)
        found = sorted(got[c], key=lambda r: r[1])
        assert [r[:2] for r in found] == [r[:2] for r in want]
        assert [x for r in found for x in r] == pytest.approx([x for r in want for x in r])
        assert sum(r[4] for r in found) == pytest.approx(sum(r[2] for r in found))


def plain_tree(skus, flows, values, names, depth=1):
    """Rows of a node and all below it."""
    inside = {(a, b): f for (a, b), f in flows.items() if a in skus and b in skus}
    total, gains = sum(inside.values()), {}
    for name in names if total else ():
        of = lambda i: values.get((i, name))
        out, into = defaultdict(float), defaultdict(float)
        for (a, b), f in inside.items():
            out[of(a)] += f / total
            into[of(b)] += f / total
        gains[name] = sum(f for (a, b), f in inside.items() if of(a) == of(b)) / total - sum(out[v] * into[v] for v in out)
    if not gains or max(gains.values()) <= 1e-9:
        return []
    name = min(n for n, g in gains.items() if g >= max(gains.values()) - 1e-9)
    children = defaultdict(set)
    for i in skus:
        children[values.get((i, name))].add(i)
    rows = []
    for value, members in children.items():
        rows += [(i, depth, name, value, round(gains[name], 9), len(members)) for i in members]
        rows += plain_tree(members, flows, values, names - {name}, depth + 1)
    return rows


def test_tree_matches_a_plain_version(spark):
    rng, matrix = random.Random(7), random_matrix(11)
    names = ["size", "Colour", "é", "maker"]
    values = {(i, n): rng.choice(["a", "b", "", "c"]) for i in range(100) for n in names if rng.random() < 0.8}
    values |= {(i, "same"): v for (i, n), v in values.items() if n == "size"}  # ties with size, and comes first
    alike = lambda a, b: 1 + 30 * (values.get((a, "size")) == values.get((b, "size"))) + 90 * (values.get((a, "é")) == values.get((b, "é")))
    flows = {c: {p: rng.choice([1.0, 2.0]) * alike(*p) for p in pairs} for c, pairs in matrix.items()}
    table = spark.createDataFrame([(c, i, j, 0.5, f) for c, pairs in flows.items() for (i, j), f in pairs.items()], PAIRS)
    attributes = spark.createDataFrame([(i, n, v) for (i, n), v in values.items()], "sku_id bigint, attr_name string, value string")
    got = sorted(((r["cid3"], r["sku_id"], r["depth"], r["attr_name"], r["attr_value"], round(r["gain"], 9), r["node_skus"])
                 for r in decision_tree(table, attributes).collect()), key=str)
    want = sorted(((c, *row) for c, pairs in flows.items()
                  for row in plain_tree({i for p in pairs for i in p}, {p: f for p, f in pairs.items() if p[0] != p[1]}, values, {*names, "same"})), key=str)
    assert max(row[2] for row in want) > 1 and got == want
    assert decision_tree(table.limit(0), attributes).collect() == []
