"""Removing passages that texts repeat, by windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import store

WINDOW_LINES = 3
#: Three sentences within a line that are shorter than this together say too little to be a passage.
SHORT_CHARS = 50
#: One or two sentences of this length are a passage by themselves, as some texts have hardly any line or sentence ends.
LONG_CHARS = 200
SENTENCE_END = r"(?<=[.!?])(?=\s+\S)|(?<=[。！？])(?=\s*\p{L})"


def _let(value, body):
    """``body`` of a value that is computed once, also where ``body`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text):
    """Lines in order, cut at sentence ends as one can hold a whole paragraph.

    Each has the number of the line it is part of, its place in that, and
    whether it is all of it; joined they give the text.
    """
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, i: _let(F.split(line, SENTENCE_END), lambda parts: F.transform(
        parts, lambda part, j: F.struct(i.alias("line"), j.alias("nth"), (F.size(parts) == 1).alias("whole"), part.alias("text"))))))


def _filled(rows):
    """Places and trimmed texts of the lines that aren't blank."""
    return F.filter(F.transform(rows, lambda r, at: F.struct(at.alias("at"), r["whole"].alias("whole"), F.trim(r["text"]).alias("text"))), lambda r: r["text"] != "")


def _windows(filled, lines: int):
    """Two hashes, the first line's number and the number of lines of each window.

    A window takes as many lines as make a long passage, ``lines`` at most.
    A text with fewer than ``lines`` is a window too.
    """
    def window(start):
        parts = [F.get(filled, start + i) for i in range(lines)]
        ends, chars = [], F.lit(0)
        for part in parts:
            chars = chars + F.coalesce(F.length(part["text"]), F.lit(0))
            ends.append(chars)
        told = (ends[-1] >= SHORT_CHARS) | F.forall(F.slice(filled, start + 1, lines), lambda p: p["whole"])
        size = F.coalesce(*[F.when(chars >= LONG_CHARS, n) for n, chars in enumerate(ends[:-1], 1)],
                          F.when(parts[-1].isNotNull() & told, lines), F.when(F.size(filled) < lines, F.size(filled) - start))
        return _let(size, lambda n: F.when(n.isNotNull(), F.struct(
            *[f(*[F.when(n > i, p["text"]) for i, p in enumerate(parts)]).alias(name) for f, name in ((F.xxhash64, "hash"), (F.hash, "check"))],
            start.alias("start"), n.cast("tinyint").alias("size"))))

    return F.filter(F.transform(filled, lambda _, at: window(at)), lambda w: w.isNotNull())


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lines: int = WINDOW_LINES) -> DataFrame:
    """Later occurrences of windows: ``doc_id``, ``text_hash`` and ``later`` for each text that has any.

    ``later`` has the start and size of each; starts count the lines that aren't blank, from 0.  Windows are compared
    without the spaces around lines.  The first occurrence is the one with
    the smallest id, then position; a null id comes last.
    """
    windows = store(
        docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("text_hash"),
                                                   F.explode(_let(_filled(_lines(F.col(text))), lambda f: _windows(f, lines))).alias("w"))
        .select("doc_id", "text_hash", "w.*"), "windows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "start")
    repeated = store(windows.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                     .where("times > 1").drop("times"), "repeated")
    return (windows.join(repeated, ["hash", "check"]).where(place != F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "size")).alias("later")))


def _without(rows, later):
    """The text left of ``rows`` without the windows in ``later``, and how many of its lines lost anything."""
    def left(kept):
        def part(i, k):
            row, before = F.get(rows, i), F.get(rows, F.get(kept, F.greatest(k - 1, F.lit(0))))
            begins = (k == 0) | (row["line"] != before["line"])
            return F.concat(F.when(begins & (k > 0), "\n").otherwise(""), F.when(begins & (row["nth"] > 0), F.ltrim(row["text"])).otherwise(row["text"]))

        return F.array_join(F.transform(kept, part), "")

    numbers = F.sequence(F.lit(0), F.size(rows) - 1)
    covered = lambda filled: F.array_distinct(F.flatten(F.transform(later, lambda w: F.slice(filled["at"], w["start"] + 1, w["size"].cast("int")))))
    return _let(_let(_filled(rows), covered), lambda gone: F.struct(
        _let(F.array_except(numbers, gone), left).alias("text"),
        F.size(F.array_distinct(F.transform(gone, lambda at: F.get(rows, at)["line"]))).alias("lines")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without the lines that later occurrences of windows cover, and how many lines lost anything as ``lines_removed``.

    All that goes also stands at an earlier place, so none is lost from the
    corpus.  Texts without repeated windows stay as they are, null and empty
    ones included, and so do blank lines.  Rows equal in id and text count as
    one text and are treated alike; rows that share an id but not the text are
    different texts.  A column named ``lines_removed`` is replaced; all others
    keep their values, whatever their names.
    """
    source = docs.drop("lines_removed")
    # Inside a struct, the columns can't clash with those joined to them.
    rows = source.select(F.struct(*(F.col(f"`{c}`") for c in source.columns)).alias("row"))
    own, words = F.col("row")[doc_id], F.col("row")[text]
    joined = rows.join(repeated_windows(docs, doc_id, text, lines), own.eqNullSafe(F.col("doc_id")) & (F.hash(words) == F.col("text_hash")), "left")
    left = F.when(F.col("later").isNotNull(), _let(_lines(words), lambda r: _without(r, F.col("later"))))
    return joined.select("row", left.alias("left")).select(
        *[F.when(F.col("left").isNull(), words).otherwise(F.col("left.text")).alias(c) if c == text else F.col("row")[c].alias(c) for c in source.columns],
        F.coalesce("left.lines", F.lit(0)).alias("lines_removed"))
