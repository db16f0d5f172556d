"""The operators over a folder of tables.

Each function takes a session and the folder, and returns the result for
the whole table.  Vocabulary files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, conversation_repair, language_id, line_dedup, personal_data, simhash, source_mix, token_files, url_filter, vector_dedup, vector_search
from shelfwise.llm.tables import new_folder, read, store

VOCABULARY = "word_bpe_49k.json"
ALLOWED = ["example.net/en/", "org/fr/"]
BLOCKED = ["net/", "example.com/de/"]
DOMAIN_SHARES = {"good": 0.90, "poor": 0.08, "toxic": 0.02}


def vocabulary(folder: str | None = None) -> str:
    """Content of the tokenizer definition that the queries use."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and SHA-256 of each document's token ids, and the SHA-256 of the text decoded from them."""
    return bpe.round_trip(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by rules for hosts and paths and by trust over links."""
    pages = read(spark, tables_dir, "pages")
    return url_filter.judge(pages, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that also stand at an earlier place."""
    return line_dedup.remove_repeated_lines(read(spark, tables_dir, "documents"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.detect(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_spans")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings among those with the same label."""
    return vector_dedup.near_duplicates(read(spark, tables_dir, "embeddings"), least=0.93)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), words=4, most=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth."""
    return vector_search.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from compressed files."""
    folder = new_folder(spark, "token-files")
    written = token_files.write(read(spark, tables_dir, "documents"), vocabulary(), end_id=2, folder=folder)
    return token_files.read(spark, written).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents as toxic, poor or good."""
    return read(spark, tables_dir, "labels").where("quality is not null or toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text have their target shares."""
    docs = read(spark, tables_dir, "documents")
    mixed = source_mix.mix(docs, document_domains(spark, tables_dir), DOMAIN_SHARES)
    return mixed.select("doc_id", "n_words", *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(DOMAIN_SHARES)], "rate", "copies")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the SHA-256 of the repaired text for each conversation of ``turns``."""
    plans = store(conversation_repair.plan(turns), "repair-plans")
    hashes = conversation_repair.digests(conversation_repair.repaired(turns, plans)).select(F.col("conv_id").alias("id"), "sha256")
    return plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how often each basic kind occurs, and the places of all findings."""
    found = personal_data.detect(read(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = F.filter("findings", lambda f: f["basic"])
    places = lambda of: F.array_join(F.transform(of, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    times = lambda kind: F.size(F.filter(basic, lambda f: f["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[times(kind).alias(f"n_{kind}") for kind in personal_data.BASIC], F.sha2(places(basic), 256).alias("base_sha256"), places("findings").alias("spans"))
