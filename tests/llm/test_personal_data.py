"""Personal data against plain patterns.  All numbers, addresses and texts are made up for the tests."""

import random
import re

from shelfwise.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_findings(text):
    found = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if plainly_valid(kind, m[0])]
    return [(start, list(PLAIN)[i], end) for start, i, end in sorted(found)]


def basic(text):
    return [(f.start, f.kind, f.end) for f, sure in personal_data.find(text) if sure]


def test_basic_kinds_equal_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567 89", "+1", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "a.b@c.de", "@x.y",
              "x@y.z_q@r.s", "@", ".", "-", " ", "(", ")", "7", "00", "é", "\n", "a%", "b+", "😀", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert basic(text) == plain_findings(text), text


def test_long_runs_take_little_time():
    for text in ["a" * 3_000_000, "1" * 3_000_000, "1." * 1_000_000, "+1 " * 1_000_000, "A1 " * 1_000_000, "a@" * 1_000_000, "0" * 9000 + ".0.0.0"]:
        personal_data.find(text)
    assert basic("x" * 1_000_000 + "@a.b 0000.1.2.3") == [(0, "email", 1_000_004), (1_000_005, "ip", 1_000_015)]


def kinds(text):
    return [f.kind for f, _ in personal_data.find(text)]


def test_checksums_and_words_nearby_decide_about_the_rest():
    assert kinds("IBAN DE89 3704 0044 0532 0130 00 AND MORE") == ["iban"]
    assert kinds("DE88 3704 0044 0532 0130 00") == []
    assert kinds("social security number 123-45-6789") == ["ssn"]
    assert kinds("part 123-45-6789") == []
    assert kinds("Tel. 030 1234 5678") == ["phone"]
    assert kinds("see 030 1234 5678") == []
    (sure, _), (unsure, _) = personal_data.find("card 4111 1111 1111 1111, version 10.0.0.1")
    assert sure.score == 1 and unsure.score == 0.4
    assert personal_data.masked("Write a@b.co or call +49 30 1234567!") == "Write [EMAIL] or call [PHONE]!"


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "a@b.co", "y"), (2, "a@b.co", "y"), (None, "é 10.0.0.1", "z"), (3, "word " * 1_000_000 + "a@b.co", "w")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, findings string")
    found = personal_data.detect(table)
    assert found.columns == ["doc_id", "findings"]
    got = [[tuple(f) for f in r["findings"]] for r in found.collect()]
    assert got == [[], [], *[[("email", 0, 6, 0.8, True)]] * 2, [("ip", 2, 10, 0.6, True)], [("email", 5_000_000, 5_000_006, 0.8, True)]]
    redacted = personal_data.redact(table)
    assert redacted.columns == table.columns
    assert [r["text"] for r in redacted.collect()][:5] == [None, "", "[EMAIL]", "[EMAIL]", "é [IP]"]
    assert personal_data.detect(table.limit(0)).collect() == []
