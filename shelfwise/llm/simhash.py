"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints that may be close are found with the binary Golay code: a
64-bit fingerprint is cut into three segments, and each segment is decoded
to the codewords near it.  Two segments that differ in at most two bits
share a codeword.  When whole fingerprints differ in at most four bits, two
of the three segments together differ in at most two, so the pair of their
codewords is a key that both fingerprints have.  All who share a key are
then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import add_columns
from shelfwise.llm.components import components, spanning_links
from shelfwise.llm.tables import store

MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length; at most 23 bits each
BLOCK = 20_000
SHORT_RUN = 12


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each the majority over the XXH64 values of the text's word shingles."""
    split = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(split)) - 1:].tolist()
    hashed = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends)], "<u8")
    ones = sum(np.unpackbits(hashed[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
               for i in range(0, len(hashed), 65536))
    return int.from_bytes(np.packbits(ones * 2 > len(hashed), bitorder="little").tobytes(), "little")


def syndrome(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the Golay code's generator x^11+x^9+x^7+x^6+x^5+x+1."""
    for bit in range(22, 10, -1):
        values = np.where(values >> bit & 1, values ^ (0b101011100011 << bit - 11), values)
    return values


@lru_cache(maxsize=1)
def corrections() -> np.ndarray:
    """For each syndrome the six flips that lead to codewords at most four bits away.

    Where the nearest codeword is at most two bits away there is one such
    codeword only, and its flips fill the row.
    """
    table = np.full((2048, 6), -1)
    for size in range(5):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)])
        for at, flip in zip(syndrome(flips), flips):
            free = np.flatnonzero(table[at] < 0)
            table[at, free[0]] = flip
    return np.where(table < 0, table[:, :1], table)


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key of each fingerprint once: positions in ``fingerprints`` and the keys."""
    words = []
    for first, length in SEGMENTS:
        segment = (fingerprints >> np.uint64(first) & np.uint64((1 << length) - 1)).astype("i8")
        words.append((segment[:, None] ^ corrections()[syndrome(segment)]) >> 11)
    made = [(pair << 24 | words[i][:, :, None] << 12 | words[j][:, None, :]).reshape(len(fingerprints), -1)
            for pair, (i, j) in enumerate(combinations(range(3), 2))]
    every = np.sort(np.concatenate(made, axis=1), axis=1)
    new = np.ones(every.shape, bool)
    new[:, 1:] = every[:, 1:] != every[:, :-1]
    return np.nonzero(new)[0], every[new]


def close(fingerprints: np.ndarray, most: int):
    """Tells which of ``others`` differ from ``one`` in at most ``most`` bits, by position."""
    return lambda one, others: np.bitwise_count(fingerprints[others] ^ fingerprints[one]) <= most


def links(fingerprints: DataFrame, most: int = MOST_BITS, block_size: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect the ``fingerprint`` values differing in at most ``most`` bits.

    Links between all pairs would grow with the square of a group; these
    connect the same groups.  A key shared by more than ``block_size``
    fingerprints is passed on in blocks, and each pair of its blocks is
    compared in a task of its own.
    """
    if most > MOST_BITS:
        raise ValueError(f"the keys find fingerprints that differ in at most {MOST_BITS} bits")

    def with_keys(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                at, key = keys(part.view("u8"))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[at])], names=["key", "a"])

    def compare(batches: Iterator[pa.RecordBatch]):
        """Links within runs of equal keys; of a run longer than a block, its members with their block."""
        held_key, held, block = None, np.empty(0, "i8"), 0

        def rows(a, b, block=-1, key=0):
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array(np.full(len(a), block)), pa.array(np.full(len(a), key))],
                names=["a", "b", "block", "key"])

        def finished():
            if block:
                return rows(held, held, block, held_key)
            return rows(*np.array(spanning_links(held, close(held.view("u8"), most)), "i8").reshape(-1, 2).T)

        for batch in batches:
            key, value = (batch.column(i).to_numpy() for i in range(2))
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])[:len(key)]
            ends = np.r_[starts[1:], len(key)][:len(starts)]
            short = ends - starts <= SHORT_RUN
            short[:1] = short[-1:] = False  # these may go on in another batch
            inside = np.repeat(short, ends - starts)
            for step in range(1, SHORT_RUN):
                one = np.flatnonzero((key[step:] == key[:-step]) & inside[step:])
                one = one[np.bitwise_count(value[one] ^ value[one + step]) <= most] if step < len(key) else one[:0]
                yield rows(value[one], value[one + step])
            for start, end in zip(starts[~short], ends[~short]):
                if key[start] != held_key:
                    yield finished()
                    held_key, held, block = key[start], held[:0], 0
                held = np.r_[held, value[start:end]]
                while len(held) > block_size:
                    yield rows(held[:block_size], held[:block_size], block, held_key)
                    held, block = held[block_size:], block + 1
        yield finished()

    def compare_blocks(group: pa.Table) -> pa.Table:
        members = np.unique(group.column("a").to_numpy())
        found = np.array(spanning_links(members, close(members.view("u8"), most)), "i8").reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    keyed = fingerprints.select("fingerprint").distinct().mapInArrow(with_keys, "key bigint, a bigint")
    compared = store(keyed.repartition("key").sortWithinPartitions("key")
                     .mapInArrow(compare, "a bigint, b bigint, block bigint, key bigint"), "compared")
    long = compared.where("block >= 0")
    blocks = long.groupBy("key").agg(F.max("block").alias("last"))
    pairs = (long.join(blocks, "key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
             .select("key", "a", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    return (compared.where("block < 0").select("a", "b")
            .unionByName(pairs.groupBy("key", "one", "two").applyInArrow(compare_blocks, "a bigint, b bigint")))


def near_duplicates(docs: DataFrame, words: int = 5, most: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is a bigint with the 64 bits over shingles of ``words``
    words; ``component_id`` is the smallest id reachable over fingerprints
    that differ in at most ``most`` bits.  Texts that are null or hold no
    words have fingerprint zero and are linked like any other.  Repeated
    rows stay; a null id belongs to its fingerprint's group and is never
    the smallest.
    """
    def compute(texts):
        return ([int.from_bytes(fingerprint(t, words).to_bytes(8, "little"), "little", signed=True) for t in texts],)

    marked = store(add_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                               ["text"], "fingerprint bigint", compute).drop("text"), "fingerprints")
    groups = components(links(marked, most)).withColumnsRenamed({"id": "fingerprint", "root": "group"})
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = store(first.join(groups, "fingerprint", "left")
                    .select("fingerprint", "first", F.coalesce("group", "fingerprint").alias("group")), "groups")
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = store(grouped.join(store(smallest, "smallest"), "group").select("fingerprint", "component_id"), "named")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
