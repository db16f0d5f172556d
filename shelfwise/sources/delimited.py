"""Tab-separated interchange files.

Older stages exchange UTF-8 tab-separated text, with or without a header
and with quoting switched off, and some exports carry NUL bytes and
warning lines.  These readers turn such files into typed DataFrames with
built-in column functions only; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False) -> DataFrame:
    """Read tab-separated text with a declared schema and quoting off."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", str(header).lower())
            .option("quote", "").option("escape", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def parse_dirty_lines(lines: DataFrame, schema: T.StructType, value_col: str = "value",
                      nul_replacement: str = "s") -> DataFrame:
    """Parse raw text lines into ``schema``, dropping lines that cannot be rows.

    NUL characters are replaced, lines starting with ``WARN:`` are dropped,
    and only lines with exactly as many tab-separated fields as the schema
    has columns are kept.  Fields are cast with ``try_cast`` so a bad value
    becomes NULL instead of failing the job.
    """
    n = len(schema.fields)
    text = F.translate(F.col(value_col), "\u0000", nul_replacement)
    parts = (lines.select(text.alias("_line"))
             .filter(~F.col("_line").startswith("WARN:"))
             .select(F.split("_line", "\t", -1).alias("_f"))
             .filter(F.size("_f") == n))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.col("_f").getItem(i)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(F.expr(f"try_cast(_f[{i}] AS {field.dataType.simpleString()})").alias(field.name))
    return parts.select(*cols)


def read_dirty_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a raw export with :func:`parse_dirty_lines`."""
    return parse_dirty_lines(spark.read.text(path), schema)


def write_delimited(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write tab-separated UTF-8 text, one folder of part files."""
    (df.write.mode(mode).option("sep", "\t").option("header", str(header).lower())
       .option("quote", "").option("escape", "").option("emptyValue", "")
       .csv(path))
