"""Language ID, line dedup, SimHash, mixing and URL rules."""

import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from shelfwise.llm import language_id, line_dedup, queries, simhash, source_mix, url_filter
from shelfwise.llm.components import components
from shelfwise.llm.tables import read

DOCS = "doc_id bigint, text string"


def test_languages_of_held_out_documents(spark, data_root):
    got = queries.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = read(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    right = got.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98


def test_spans_scripts_and_texts_without_letters(spark):
    # Short texts made up for two languages in Latin letters and one in Greek.
    known = [("the cat and the dog with this thing", "en")] * 3 + [("der hund und die katze mit dem ding", "de")] * 3 + [("το σπιτι και η γατα", "el")] * 3
    model = language_id.fit(spark.createDataFrame([*known, (None, "en"), ("x", None)], "text string, lang string"))
    mixed = "the cat and the dog with this thing " * 3 + "der hund und die katze mit dem ding " * 4
    texts = [mixed, "η γατα", None, "", "12 !?", "привет"]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], DOCS + ", score int")
    got = {r["doc_id"]: r for r in language_id.detect(rows, model).collect()}
    assert got[0]["lang_pred"] == "de" and got[0]["lang_spans"] == "en:24 de:32" and 0.5 < got[0]["score"] < 0.7
    assert got[1]["lang_pred"] == "el"
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in (2, 3, 4))
    assert got[5]["lang_pred"] in model.languages and got[5]["score"] < 0.5
    empty = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language_id.detect(rows, empty).collect()} == {"und"}


def test_shortcut_gives_a_best_path():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(size=(6, 3)).round(2)
        value = lambda p: scores[range(6), p].sum() - 2.0 * np.count_nonzero(np.diff(p))
        every = max(value(np.array(p)) for p in np.ndindex(*[3] * 6))
        assert value(language_id.best_path(scores, 2.0)) == pytest.approx(every)


def test_later_windows_lose_their_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c\nd\ny"), (3, "b\nc\nz"), (4, None), (5, ""), (6, "k\nk\nk\nk"), (7, "a\nb\nc\nd"), (7, "a\nb\nc\nd"), (None, "b\nc\nd")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], DOCS + ", lines_removed int")
    got = sorted(((r["doc_id"] or 99, r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "b\nc\nz", 0), (4, None, 0), (5, "", 0), (6, "k", 3),
                          (7, "", 4), (7, "", 4), (99, "", 3)], key=str)


def test_passages_within_lines_and_short_texts_lose_their_repeats(spark):
    one, two, three = "The first part of a notice.", "Its second part is here.", "And this part ends it!"
    long = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, f"Start. {one} {two} {three} More."), (2, f"Other. {one} {two} {three} End.\nlast"), (3, f"{one} {two} {three}\n\nrest"),
            (4, f"Ahead. {long}"), (5, f"{long} Behind."), (6, "a\nb"), (7, "a\nb"), (8, "a\nc"), (9, "No. No. No. x"), (10, "No. No. No. y")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    want = {i: (text, 0) for i, text in rows}
    assert got == want | {2: ("Other. End.\nlast", 1), 3: ("\nrest", 1), 5: ("Behind.", 1), 7: ("", 2)}


def plain_rows(text):
    """Parts of a text's lines, and whether each is a whole line."""
    lines = [re.split(line_dedup.SENTENCE_END.replace("\\p{L}", "\\w"), line) for line in text.split("\n")]
    return [(part, len(parts) == 1) for parts in lines for part in parts]


def plain_windows(text):
    """Texts and places of a text's windows, one by one."""
    rows, whole = zip(*plain_rows(text))
    filled = [i for i, row in enumerate(rows) if row.strip(" ")]
    for at in range(len(filled)):
        for size in (1, 2, 3):
            places = filled[at:at + size]
            texts = tuple(rows[i].strip(" ") for i in places)
            chars = sum(map(len, texts))
            if len(places) == size and (chars >= 200 or size == 3 and (chars >= 50 or all(whole[i] for i in places))):
                yield texts, places
                break
        else:
            if len(filled) < 3:
                yield tuple(rows[i].strip(" ") for i in filled[at:]), filled[at:]


def test_repeats_equal_a_plain_version(spark):
    rng = random.Random(2)
    parts = ["One short line.", "x", "A somewhat longer sentence about nothing at all.", "word " * 45 + "end.", "Why?", "", " ", "Last words of it all!"]
    docs = [(i, "".join(rng.choice(parts) + rng.choice([" ", "\n", "\n"]) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    seen, gone = set(), {}
    for i, text in docs:
        for texts, places in plain_windows(text):
            if texts in seen:
                gone.setdefault(i, set()).update(places)
            seen.add(texts)
    # Names that the operator uses itself mustn't matter.
    table = spark.createDataFrame([(*d, 7, 8, 9) for d in docs], DOCS + ", `_id` int, `row` int, later int")
    got = line_dedup.remove_repeated_lines(table).collect()
    assert all((r["_id"], r["row"], r["later"]) == (7, 8, 9) for r in got) and len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        left = [row for i, (row, _) in enumerate(plain_rows(texts[r["doc_id"]])) if i not in gone.get(r["doc_id"], ())]
        assert "".join(left).split() == r["text"].split() or " ".join(left).split() == r["text"].split()
        assert (r["lines_removed"] > 0) == (r["doc_id"] in gone)


def test_fingerprints_by_definition():
    text = "The cat\tsat ON the mat\x0bÄnd the CAT sat"
    words = "the cat sat on the mat Änd the cat sat".split(" ")
    hashed = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))
    assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint("one two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("block", [30, 20_000])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63 - 1, 150)
    flips = [np.bitwise_or.reduce(np.int64(1) << rng.choice(63, rng.integers(1, 7), replace=False)) for _ in range(300)]
    dense = [base[0] ^ np.bitwise_or.reduce(np.int64(1) << rng.choice(30, 2, replace=False)) for _ in range(120)]
    values = np.unique(np.r_[base, rng.choice(base, 300) ^ np.array(flips), dense])
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    root = values.copy()
    for _ in values:
        new = np.where(near, root, root.max()).min(axis=1)
        if (new == root).all():
            break
        root = new
    found = components(simhash.links(spark.createDataFrame([(int(v),) for v in values], "fingerprint bigint"), 4, block))
    got = {r["id"]: r["root"] for r in found.collect()}
    assert [got.get(v, v) for v in values.tolist()] == root.tolist()


def test_groups_of_documents(spark):
    docs = spark.createDataFrame([(4, "a b c d e"), (2, "A b\nc d e"), (9, None), (7, ""), (8, "quite another text here"), (8, "quite another text here")], DOCS)
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs, 4, 4).collect())
    assert got == [(2, 2), (4, 2), (7, 7), (8, 8), (8, 8), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_one_row_of_each_group_stays(spark):
    once, twice, unnamed = "a text that was loaded once", "some other words came in twice", "nobody gave these words any id"
    rows = [(1, once), (2, twice), (2, twice), (3, twice), (None, unnamed), (None, unnamed), (None, once), (4, "first of two under one id"), (4, "quite different content here below")]
    got = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[1], rows[4], *rows[7:]], key=str)


def test_rates_meet_targets_and_copies_follow(spark):
    # Invented texts whose words give their domain away.
    docs = spark.createDataFrame([(i, ("good fine " if i % 4 else "bad awful ") * 5) for i in range(400)] + [(None, None), (1000, "")], DOCS)
    labelled = spark.createDataFrame([(i, "good" if i % 4 else "bad") for i in range(0, 400, 3)], "doc_id bigint, domain string")
    mixed = source_mix.mix(docs, labelled, {"good": 0.9, "bad": 0.1})
    totals = mixed.selectExpr("sum(rate * n_words * posterior[0])", "sum(rate * n_words * posterior[1])", "sum(n_words)", "min(rate)", "count(*)").first()
    assert totals[0] / totals[2] == pytest.approx(0.9, abs=0.01) and totals[1] / totals[2] == pytest.approx(0.1, abs=0.01)
    assert totals[3] >= 0 and totals[4] == 402
    used = mixed.selectExpr("sum(copies)").first()[0]
    assert source_mix.apply_mix(docs, mixed).count() == used
    assert source_mix.mix(docs.limit(0), labelled, {"good": 0.9, "bad": 0.1}).collect() == []


def test_url_parts_rules_and_trust(spark):
    urls = [("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"), ("https://x.net/de", "x.net", "/de", "net/", "block"),
            ("http://x.net", "x.net", "", None, "block"), ("nothing", "", "", None, "allow"), (None, "", "", None, "allow"), ("a://b://c/d", "b:", "//c/d", None, "allow"),
            ("http://friend.org/x", "friend.org", "/x", None, "allow"), ("http://notnet/", "notnet", "/", None, "allow")]
    html = '<a href="http://x.net/">link</a>'
    pages = spark.createDataFrame([(i, u[0], html if i == 2 else None, "old") for i, u in enumerate(urls)], "page_id int, url string, html string, host string")
    got = {r["page_id"]: r for r in url_filter.judge(pages, ["example.net/en/"], ["net/"]).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(len(urls))] == [u[1:] for u in urls]
    assert url_filter.judge(pages.limit(0), ["a/"], ["b/"]).collect() == []


def test_distrust_goes_against_links_and_trust_along_them(spark):
    links = spark.createDataFrame([("fan", "bad", 1.0), ("good", "friend", 1.0)], "source string, target string, weight double")
    seeds = spark.createDataFrame([("trust", "good", 1.0), ("distrust", "bad", 2.0)], "kind string, host string, mass double")
    got = {r["host"]: (r["trust"] > 0, r["distrust"] > 0) for r in url_filter.spread(links, seeds).collect()}
    assert got == {"good": (True, False), "friend": (True, False), "bad": (False, True), "fan": (False, True)}
