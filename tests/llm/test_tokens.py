"""Encoding, decoding, token files and token totals."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import bpe, token_files
from shelfwise.llm.tables import new_folder
from shelfwise.llm.token_counts import TokenTotals

# Texts made up to meet rare cases of normalisation and splitting.
TEXTS = [
    None, "", "  \n ", "It's WE'RE don’t 'S", "ΑΣ ΣΑΣ", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "a\x1cb\x85c\u200bd\x00",
    "e\u0301 é İstanbul ß ﬁ", "中文字 한국어 12345 ½ Ⅷ", "🙂👍🏽!!!...", "ab" * 3000, "same text", "same text",
]


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def test_encoding_equals_the_library_and_decoding_too(spark, definition, library):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, definition), definition).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i]["token_ids"]), "<u4").tolist() == ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_a_full_table_of_words_starts_anew(definition, library):
    encoder = bpe.WordPairEncoder(definition, remembered=2)
    text = "one two three four two one"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_an_empty_table(spark, definition):
    assert bpe.encode(spark.createDataFrame([], "doc_id bigint, text string"), definition).collect() == []


@pytest.mark.parametrize("file_tokens", [10, 10**6])
def test_token_files_read_back_in_order(spark, definition, library, file_tokens):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    written = token_files.write(docs, definition, 2, new_folder(spark, "test"), file_tokens=file_tokens)
    got = sorted(map(tuple, token_files.read(spark, written).collect()))
    start = 0
    for (doc_id, text), row in zip(sorted((100 - i, t) for i, t in enumerate(TEXTS)), got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row[:3] == (doc_id, start, len(ids))
        assert zlib.crc32(row[3]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    names = [name for name, _, _ in written.files]
    found = [x for n in names if (x := token_files.TokenFile(written.folder, n).find(97)) is not None]
    assert [x.tolist() for x in found] == [[*library.encode(TEXTS[3], add_special_tokens=False).ids, 2]]


def test_token_files_of_an_empty_table_and_null_ids(spark, definition):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_files.read(spark, token_files.write(empty, definition, 2, new_folder(spark, "test"))).collect() == []
    rows = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b")], "doc_id bigint, text string")
    got = token_files.read(spark, token_files.write(rows, definition, 2, new_folder(spark, "test"))).collect()
    assert sorted((r["start"], r["doc_id"]) for r in got) == [(0, None), (2, 5), (4, 5)]


def test_totals_follow_inserts_changes_removals_and_replays(spark, definition, library):
    columns = "doc_id bigint, source string, lang string, text string, removed boolean"
    first = [(1, "a", "en", "one two", False), (2, "a", "en", "three", False), (3, "b", None, "four", False), (None, "b", None, None, None)]
    second = [(1, "a", "en", None, True), (2, "b", "de", "three four five", False), (2, "b", "de", "three", False), (9, "a", "en", None, True)]
    totals = TokenTotals(spark, new_folder(spark, "test"))

    def now():
        return {(r["source"], r["lang"]): (r["docs"], r["tokens"]) for r in totals.totals().collect()}

    assert now() == {}
    totals.commit(1, spark.createDataFrame(first, columns), definition, "v1")
    assert now() == {("a", "en"): (2, 3), ("b", None): (2, 1)}
    for batch, rows in ((2, second), (2, second), (1, first)):  # the same batches arrive again
        totals.commit(batch, spark.createDataFrame(rows, columns), definition, "v1")
        assert now() == {("b", "de"): (1, 3), ("b", None): (2, 1)}
