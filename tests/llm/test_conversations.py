"""Conversation repair against a search of all edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from shelfwise.llm import conversation_repair, queries

VISIBLE = r"[^\x20\x09-\x0D]"


def every_repair(turns, most):
    """Cost and letters of all edits up to a cost that give a valid conversation."""
    waiting = [(0, "", "", 0)]
    while waiting:
        cost, letters, roles, at = waiting.pop()
        if cost > most or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters, roles
        waiting += [(cost + 2, letters + "I", roles + r, at) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            waiting.append((cost + 3, letters + "D", roles, at + 1))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                waiting.append((cost + more, letters + "K", roles + role, at + 1))
                waiting += [(cost + 2 + more, letters + "R", roles + r, at + 1) for r in "ua"]


def test_edits_are_the_cheapest_and_first_by_letters():
    rng = random.Random(3)
    short = [list(t) for n in range(3) for t in itertools.product(itertools.product("sua-", ("", "truncated", "blank")), repeat=n)]
    for turns in short + [[(rng.choice("suua-a"), rng.choice(("", "", "truncated", "duplicate"))) for _ in range(5)] for _ in range(60)]:
        cost, letters = conversation_repair.cheapest(turns)
        assert (cost, letters) == min(every_repair(turns, cost))[:2], turns


def plainly(rows):
    """Report of one conversation, with the faults counted one by one."""
    rows = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(VISIBLE, text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[1][:1] for r in rows]
    numbers = {r[0] for r in rows} - {None}
    cost, letters = conversation_repair.cheapest([(i if i in ("s", "u", "a") else "-", f) for i, f in zip(initials, faults)])
    lines, left, last = [], iter(rows), ""
    for letter in letters:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter != "D":
            last = role[0] if letter == "K" else "a" if last == "u" else "u"
            lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    talk = {c: [(t, rng.choice(["system", "user", "assistant", "tool", "", None]), rng.choice(["Yes.", "No!", "Well", " ", None, "Ünï? ", "a\nb.\n"]))
                for t in range(rng.randint(1, 9)) if rng.random() < 0.8] for c in range(60)}
    talk[100] = [(None, "user", "Hello."), (0, "assistant", "Hi."), (7, "assistant", "Hi.")]
    talk[101] = [(1, "user", "Same."), (1, "user", "Same."), (2, "assistant", "Fine.")]
    talk[102] = [(t, "user" if t % 2 == 0 else "assistant", f"{t}" + "." * (t % 7 > 0)) for t in range(30_000)]
    talk[103] = [(0, "user", "word " * 400_000 + "."), (1, "assistant", "short")]
    talk[None] = [(0, "assistant", "Nobody asked.")]
    return {c: rows for c, rows in talk.items() if rows}


def test_reports_and_texts_match_a_plain_version(spark, turns):
    rows = [(c, *row, 0) for c, talk in turns.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit int").repartition(7)
    got = {r[0]: tuple(r)[1:] for r in queries.conversation_repairs(table).collect()}
    assert got == {c: plainly(talk) for c, talk in turns.items()}
    assert queries.conversation_repairs(table.limit(0)).collect() == []


def test_repaired_turns_alternate(spark, turns):
    table = spark.createDataFrame([(c, *row) for c, talk in turns.items() for row in talk if c != 103], "conv_id bigint, turn bigint, role string, text string")
    rows = conversation_repair.repaired(table, conversation_repair.plan(table)).drop("text").collect()
    for _, talk in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r)), key=lambda r: r[0]):
        talk = list(talk)
        assert [r["position"] for r in talk] == list(range(len(talk)))
        assert re.fullmatch("s?(ua)+", "".join(r["role"][0] for r in talk))
