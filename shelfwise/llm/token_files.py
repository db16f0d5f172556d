"""Files of compressed token ids with access to single documents.

Each document's ids are compressed on their own, with a dictionary trained
on a sample of documents, so that short ones stay small and any one can be
read alone.  A file holds, in this order: the compressed documents; an
index of three 64-bit integers for each (id, number of tokens, end of its
bytes); and a footer with the number of documents, the bytes for each token
id and the dictionary's SHA-256.  All numbers are little-endian.
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import add_columns
from shelfwise.llm.library_encoder import load
from shelfwise.llm.tables import store

FOOTER = "<qq32s"
FOOTER_BYTES = struct.calcsize(FOOTER)
SAMPLED_TEXTS = 1000
DICTIONARY_BYTES = 64 << 10
FILE_TOKENS = 20_000_000
NO_ID = -(1 << 63)


@dataclass
class TokenFiles:
    """A written set of files: its folder, and for each file in order its name, tokens before it, and documents."""

    folder: str
    files: list[tuple[str, int, int]]


def width(definition_ids: int) -> int:
    """Bytes that hold every token id."""
    return 2 if definition_ids <= 1 << 16 else 4


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for documents like ``samples``; their own bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@lru_cache(maxsize=4)
def codecs(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """Compressor and decompressor that share a dictionary."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write(docs: DataFrame, definition: str, end_id: int, folder: str, doc_id: str = "doc_id", text: str = "text",
          file_tokens: int = FILE_TOKENS) -> TokenFiles:
    """Encode whole texts, each with ``end_id`` after it, and write them in ascending order of id.

    A null text has the end token only.  A null id comes first and reads
    back as null; documents with equal ids stay together in any order.  A
    task that runs again writes a file of its own name, and only files of
    tasks that succeeded are listed.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    end = struct.pack("<I", end_id)
    size = width(max(end_id, *_ids(definition)) + 1)

    def serialized(texts: list[str | None]) -> list[bytes]:
        return [np.frombuffer(ids + end, "<u4").astype(f"<u{size}").tobytes() for ids in load(definition).encode_all(texts)]

    share = min(1.0, SAMPLED_TEXTS / max(1, rows.count()))
    sample = add_columns(rows.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share), ["text"], "ids binary",
                         lambda texts: (serialized(texts),), drop=("text",))
    dictionary = train_dictionary([bytes(r["ids"]) for r in sample.select("ids").orderBy("doc_id").limit(2 * SAMPLED_TEXTS).collect()])
    mark = hashlib.sha256(dictionary).digest()
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{mark.hex()}.dictionary") as out:
        out.write(dictionary)

    def compress(texts):
        ids = serialized(texts)
        return [codecs(dictionary)[0].compress(x) for x in ids], [len(x) // size for x in ids]

    encoded = store(add_columns(rows, ["text"], "packed binary, n_tokens bigint", compress, drop=("text",)), "encoded")
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0

    def write_file(batches):
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        files, path = fs.FileSystem.from_uri(folder)
        index, at = [], 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                packed = batch.column("packed").to_pylist()
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                ends = at + np.cumsum([len(p) for p in packed], dtype="<i8")
                at = int(ends[-1]) if len(ends) else at
                out.write(b"".join(packed))
                index.append(np.stack([ids, batch.column("n_tokens").to_numpy(), ends], axis=1).astype("<i8"))
            rows = np.concatenate(index) if index else np.empty((0, 3), "<i8")
            out.write(rows.tobytes())
            out.write(struct.pack(FOOTER, len(rows), size, mark))
        yield pa.RecordBatch.from_pydict({"name": [name], "tokens": [int(rows[:, 1].sum())], "docs": [len(rows)]})

    written = (encoded.repartitionByRange(max(1, -(-total // file_tokens)), "doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write_file, "name string, tokens bigint, docs bigint").collect())
    listed, before = [], 0
    for r in sorted(written, key=lambda r: r["name"]):
        listed.append((r["name"], before, r["docs"]))
        before += r["tokens"]
    return TokenFiles(folder, listed)


def _ids(definition: str) -> list[int]:
    """All token ids of a tokenizer definition."""
    return [*load(definition).spec["model"]["vocab"].values(), *load(definition).special.values()]


class TokenFile:
    """One file opened for reading."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size() - FOOTER_BYTES
        docs, self.width, mark = struct.unpack(FOOTER, self.file.read_at(FOOTER_BYTES, end))
        self.index = np.frombuffer(self.file.read_at(24 * docs, end - 24 * docs), "<i8").reshape(-1, 3)
        with files.open_input_file(f"{path}/{mark.hex()}.dictionary") as stored:
            dictionary = stored.read()
        if hashlib.sha256(dictionary).digest() != mark:
            raise ValueError(f"the dictionary of {name} has changed")
        self.codec = codecs(dictionary)[1]

    def tokens(self, at: int) -> np.ndarray:
        """Token ids of the document at a position of the index; reads its bytes only."""
        start = int(self.index[at - 1, 2]) if at else 0
        packed = self.file.read_at(int(self.index[at, 2]) - start, start)
        return np.frombuffer(self.codec.decompress(packed), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """Token ids of the first document with an id, or None."""
        at = int(np.searchsorted(self.index[:, 0], doc_id))
        return self.tokens(at) if at < len(self.index) and self.index[at, 0] == doc_id else None


def read(spark: SparkSession, written: TokenFiles) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and packed 32-bit ``token_ids``."""
    folder = written.folder
    files = spark.createDataFrame(written.files or [("", 0, 0)], "name string, before bigint, docs bigint").where("docs > 0")

    def open_files(batches):
        for batch in batches:
            for name, before in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist()):
                file = TokenFile(folder, name)
                starts = before + np.cumsum(file.index[:, 1]) - file.index[:, 1]
                for first in range(0, len(starts), 500):
                    part = slice(first, first + 500)
                    ids = file.index[part, 0]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, mask=ids == NO_ID), "start": starts[part], "n_tokens": file.index[part, 1],
                        "token_ids": pa.array([file.tokens(i).tobytes() for i in range(first, first + len(ids))], pa.binary())})

    return (files.repartition(max(1, len(written.files)), "name")
            .mapInArrow(open_files, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"))
