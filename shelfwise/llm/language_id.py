"""Language of texts, and of the spans of texts that mix languages.

Character trigrams of labelled texts give each word a score for each
language.  The script of a word's letters narrows the languages that it can
belong to.  The best sequence of languages over a text's words is the one
with the highest sum of scores, less a penalty for each switch.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import add_columns, slices

UNKNOWN = "und"
TRAINING_TEXTS = 1500
SWITCH_PENALTY = 12.0
REMEMBERED_WORDS = 200_000

# First code point of each range and the script that its letters belong to.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other asian"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2C00, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFF21, "latin"), (0xFF66, "kana"),
    (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPTS]


def script(letter: str) -> str:
    """Script of a letter by its code point."""
    return SCRIPTS[bisect_right(SCRIPT_STARTS, ord(letter)) - 1][1]


def letters(chunk: str) -> str:
    """A chunk's runs of letters in lower case, with a blank around each; blank if it has none."""
    if not chunk.isalpha():
        chunk = " ".join("".join([c if c.isalpha() else " " for c in chunk]).split())
    return f" {chunk.lower()} " if chunk else ""


@dataclass
class Model:
    """Languages, and what tells them apart.

    ``pieces`` maps a trigram to its row of ``scores``, the log-probabilities
    in each language; the last row is for unseen ones.  ``scripts`` maps a
    script to its row of ``candidates``, which marks the languages seen in
    it; the last row is for other scripts and marks none.
    """

    languages: list[str]
    pieces: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, int]
    candidates: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = TRAINING_TEXTS) -> Model:
    """Count the trigrams of about ``texts`` labelled texts of each language.

    The texts are those with the smallest hash values of their content, so
    the same rows give the same model however they are partitioned.  Rows
    without text or language are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, np.zeros((1, 0)), {}, np.zeros((1, 0), bool))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts / sizes[k]))]), F.col("lang"))
    chosen = rows.where((F.xxhash64("text") / 2.0**64 + 0.5) <= share)

    def count(batches):
        counted = Counter()
        for batch in batches:
            for part in slices(batch):
                for content, language in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    for chunk, times in Counter(content.split()).items():
                        padded = letters(chunk)
                        for i in range(len(padded) - 2):
                            counted[language, padded[i:i + 3]] += times
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in counted], pa.string()), "piece": pa.array([k[1] for k in counted], pa.string()),
            "times": pa.array(counted.values(), pa.int64())})

    counts = (chosen.mapInArrow(count, "lang string, piece string, times bigint")
              .groupBy("piece", "lang").agg(F.sum("times").alias("times")).toPandas())
    pieces = {k: i for i, k in enumerate(sorted(set(counts["piece"])))}
    scripts = {k: i for i, k in enumerate(sorted({script(p[1]) for p in pieces}))}
    table, seen = np.zeros((len(pieces) + 1, len(languages))), np.zeros((len(scripts) + 1, len(languages)))
    for piece, language, times in counts.itertuples(index=False):
        table[pieces[piece], languages.index(language)] = times
        seen[scripts[script(piece[1])], languages.index(language)] += times
    scores = np.log((table + 1) / (table.sum(axis=0) + len(table)))
    return Model(languages, pieces, scores, scripts, seen > 0.01 * np.maximum(table.sum(axis=0), 1))


class Scorer(dict):
    """Maps text without white space to the row of ``table`` with its scores and letters; row 0 is for no letters."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.restart()

    def restart(self):
        """Forget all words."""
        self.clear()
        self.table = np.zeros((1, len(self.model.languages) + 1), "f4")

    def learn(self, chunks: set[str]) -> None:
        """Score new words together.

        The best language's score is zero, languages of other scripts get
        less than all candidates, and words of unknown scripts don't tell.
        """
        new = [c for c in chunks if c not in self]
        padded = [letters(c) for c in new]
        self.update((c, 0) for c, p in zip(new, padded) if not p)
        new, padded = [c for c, p in zip(new, padded) if p], [p for p in padded if p]
        if not new:
            return
        model, unseen = self.model, len(self.model.pieces)
        row_of = model.pieces.get
        rows = [row_of(p[i:i + 3], unseen) for p in padded for i in range(len(p) - 2)]
        sizes = np.array([len(p) - 2 for p in padded])
        total = np.add.reduceat(model.scores[rows], np.cumsum(sizes) - sizes)
        candidates = model.candidates[[model.scripts.get(script(p[1]), -1) for p in padded]]
        lowest = np.where(candidates, total, np.inf).min(axis=1, keepdims=True)
        total = np.where(candidates, total, lowest - 5)
        total = np.where(candidates.any(axis=1, keepdims=True), np.maximum(total - total.max(axis=1, keepdims=True), -20), 0)
        self.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, np.column_stack([total, sizes]).astype("f4")])


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the path with the highest sum of scores less ``penalty`` for each switch."""
    total = scores.sum(0)
    main = int(total.argmax())
    gain = np.cumsum(scores - scores[:, [main]], axis=0, dtype="f8")
    before = np.minimum.accumulate(np.r_[np.zeros((1, gain.shape[1])), gain[:-1]], axis=0)
    # If no run of words gains more than half a switch by another language, no path with switches is better.
    if (gain - before).max(initial=0) <= penalty / 2:
        return np.full(len(scores), main)
    rows = scores.tolist()
    best, back = rows[0], []
    for row in rows[1:]:
        top = max(best)
        source = best.index(top)
        back.append([i if b >= top - penalty else source for i, b in enumerate(best)])
        best = [s + max(b, top - penalty) for s, b in zip(row, best)]
    at = best.index(max(best))
    path = [at]
    for row in reversed(back):
        at = row[at]
        path.append(at)
    return np.array(path[::-1])


def spans(path: np.ndarray) -> list[tuple[int, int, int]]:
    """First word, end and language of each run of equal languages."""
    starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
    return [(int(s), int(e), int(path[s])) for s, e in zip(starts, [*starts[1:], len(path)])]


def detect(docs: DataFrame, model: Model, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language of most letters and ``score`` their share,
    lowered where another language explains the same words nearly as well.
    ``lang_spans`` lists the spans as ``language:words`` in their order.  A
    text that is null or has no letters is ``und`` with score 0 and no
    spans, as is any text for a model without languages.  Columns named
    like the added ones are replaced.
    """
    state = {}

    def one(scorer: Scorer, chunks: list[str]) -> tuple[str, float, str]:
        rows = np.array([*map(scorer.__getitem__, chunks)], int)
        table = scorer.table[rows[rows > 0]]
        if not len(table):
            return UNKNOWN, 0.0, ""
        scores, sizes = table[:, :-1], table[:, -1]
        path = best_path(scores, penalty)
        shares = np.bincount(path, sizes, len(model.languages))
        main = int(shares.argmax())
        sums = scores[path == main].sum(0, dtype="f8")
        chance = 1 / np.exp(np.minimum(sums - sums[main], 50)).sum()
        found = " ".join(f"{model.languages[k]}:{e - s}" for s, e, k in spans(path))
        return model.languages[main], float(min(1.0, shares[main] / shares.sum() * chance)), found

    def compute(texts: list[str | None]) -> tuple[list, list, list]:
        if not texts or not model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [""] * len(texts)
        scorer = state.setdefault("scorer", Scorer(model))
        if len(scorer) > REMEMBERED_WORDS:
            scorer.restart()
        chunks = [(t or "").split() for t in texts]
        scorer.learn(set().union(*chunks))
        return tuple(map(list, zip(*[one(scorer, c) for c in chunks])))

    return add_columns(docs, [text], "lang_pred string, score double, lang_spans string", compute)
