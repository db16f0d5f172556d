"""From raw documents to token ids, stage by stage.

Every stage takes a session, the documents that the one before it kept and
the folder of tables, and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, language_id, line_dedup, queries, simhash, source_mix
from shelfwise.llm.tables import new_folder, read


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a recognised language; those without any letters go."""
    found = language_id.detect(docs, language_id.fit(docs))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take repeated passages out; documents of which nothing is left go."""
    found = line_dedup.remove_repeated_lines(docs)
    left = found.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, then text hash.

    Rows without an id come last in their group, and stay if nothing else is like them.
    """
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    found = simhash.near_duplicates(rows, words=4, most=4, doc_id="_row")
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use each document as often as the target shares of good, poor and toxic text ask for."""
    domains = queries.document_domains(spark, tables_dir)
    return source_mix.apply_mix(docs, source_mix.mix(docs, domains, queries.DOMAIN_SHARES))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode whole texts."""
    return bpe.encode(docs, queries.vocabulary())


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing sources to target weights", target_mix),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written and read again."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
