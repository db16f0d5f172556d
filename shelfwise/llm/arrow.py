"""Adding columns that Python computes from text, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

ARROW_TYPES = {
    "binary": pa.binary(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
    "double": pa.float64(), "boolean": pa.bool_(),
}


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``max_bytes`` each, one row at least."""
    rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def add_columns(df: DataFrame, inputs: list[str], added: str, compute: Callable[..., tuple], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from lists of the ``inputs``' values.

    ``added`` is the new columns' DDL (``"ids binary, n bigint"``) and
    ``compute`` returns one list of values for each.  A column of ``df``
    with a new column's name is replaced.  Columns named in ``drop`` are left out
    of the result, which spares long inputs the way back from Python.
    """
    fields = StructType.fromDDL(added).fields
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [c for c in df.columns if c.lower() not in gone]
    source = df.select(*kept, *[c for c in df.columns if c.lower() in gone and c in inputs])
    schema = StructType([df.schema[c] for c in kept] + fields)
    types = [ARROW_TYPES.get(f.dataType.simpleString()) or to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                made = compute(*(part.column(c).to_pylist() for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                    names=schema.names)

    return source.mapInArrow(run, schema)
