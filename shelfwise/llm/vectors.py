"""Embedding vectors as packed double-precision rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def usable(embeddings: DataFrame, vec_id: str, embedding: str, *others: str) -> DataFrame:
    """``vec_id``, the other columns, ``dim`` and ``vector``: the packed doubles of each usable vector.

    Left out are rows without id and vectors that are null, empty, zero or
    hold a null or non-finite component.
    """
    value = F.col(embedding).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = embeddings.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), *others, value.alias("value")).where(F.coalesce(fine, F.lit(False)))
    kept = ["vec_id", *others]
    schema = StructType([*(rows.schema[c] for c in kept), *StructType.fromDDL("dim int, vector binary")])

    def pack(batches):
        for batch in batches:
            lists = batch.column("value")
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            parts = np.split(flat, ends[:-1]) if len(ends) else []
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([len(p) for p in parts], pa.int32()),
                 pa.array([p.tobytes() for p in parts], pa.binary())], names=schema.names)

    return rows.mapInArrow(pack, schema)


def matrix(column) -> np.ndarray:
    """Rows of a packed column whose vectors have one length."""
    return np.stack([np.frombuffer(v, "f8") for v in column.to_pylist()])


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is taken out first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
