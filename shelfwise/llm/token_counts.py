"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.arrow import add_columns
from shelfwise.llm.library_encoder import load

KEYS = ["source", "lang", "version"]
TABLES = {
    "ledger": "doc_id bigint, source string, lang string, n_tokens bigint, version string, batch bigint, attempt bigint",
    "changes": "source string, lang string, docs bigint, tokens bigint, version string, batch bigint, attempt bigint",
    "commits": "version string, batch bigint, attempt bigint",
}


class TokenTotals:
    """Totals stored in a shared folder.

    A batch of changed documents becomes one row of signed differences for
    each source and language, and the totals are the sum over all batches.
    Each attempt to write a batch has files of its own.  They count once the
    attempt is listed as committed, and only the last committed attempt of a
    batch does, so a batch that is sent again or stopped half-way changes
    nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, columns in TABLES.items():  # an empty table, so that there is one to read
            spark.createDataFrame([], columns).write.mode("append").parquet(f"{folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """Rows of a table that belong to committed attempts."""
        read = lambda n: self.spark.read.schema(StructType.fromDDL(TABLES[n])).parquet(f"{self.folder}/{n}")
        # One row for each batch, so small enough to broadcast.
        last = read("commits").groupBy("version", "batch").agg(F.max("attempt").alias("attempt"))
        return read(name).join(F.broadcast(last), ["version", "batch", "attempt"])

    def commit(self, batch: int, changed: DataFrame, definition: str, version: str) -> None:
        """Count the tokens of changed documents and add the differences to the totals.

        ``changed`` has ``doc_id``, ``source``, ``lang``, ``text`` and
        ``removed``.  A document counts as its text says, or not at all if
        removed; what earlier batches counted for it is taken back, under
        the source and language it had then.  Batches of a version are
        numbered in the order of the changes, and one that is already
        committed is ignored, whatever is sent under its number.  Of several rows for one id,
        a removed one wins, then the one with the most tokens.  A null text
        has no tokens; a null id is an id of its own.
        """
        if not self.table("commits").where((F.col("version") == version) & (F.col("batch") == batch)).isEmpty():
            return
        attempt = time.time_ns()
        marks = [F.lit(version).alias("version"), F.lit(batch).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt")]
        counted = add_columns(changed.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", "lang", "text", "removed"),
                              ["text"], "n_tokens bigint", lambda texts: ([len(ids) // 4 for ids in load(definition).encode_all(texts)],), drop=("text",))
        chosen = counted.groupBy("doc_id").agg(F.max(F.struct(
            F.coalesce("removed", F.lit(False)).alias("removed"), "n_tokens", "source", "lang")).alias("c"))
        now = chosen.select("doc_id", "c.source", "c.lang", F.when(~F.col("c.removed"), F.col("c.n_tokens")).alias("n_tokens"))
        now.select("*", *marks).write.mode("append").parquet(f"{self.folder}/ledger")
        ledger = self.spark.read.schema(StructType.fromDDL(TABLES["ledger"])).parquet(f"{self.folder}/ledger")
        now = ledger.where(F.col("attempt") == attempt)
        earlier = self.table("ledger").where((F.col("version") == version) & (F.col("batch") < batch))
        before = (earlier.join(now.select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
                  .groupBy("doc_id").agg(F.max_by(F.struct("source", "lang", "n_tokens"), "batch").alias("c")).select("c.*"))
        signed = now.select("source", "lang", F.lit(1).alias("sign"), "n_tokens").union(
            before.select("source", "lang", F.lit(-1), "n_tokens")).where("n_tokens is not null")
        (signed.groupBy("source", "lang").agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
         .select("*", *marks).write.mode("append").parquet(f"{self.folder}/changes"))
        self.spark.range(1).select(*marks).write.mode("append").parquet(f"{self.folder}/commits")

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``version``, ``docs`` and ``tokens``; groups without documents are left out."""
        return (self.table("changes").groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                .where("docs != 0"))
