"""The operators with production parameters, applied to the tables of a data directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over whole
tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import collocations, decontamination, html_extraction, language_id, license_scan, packing, quality_model, quality_rules, simhash_dedup, substring_dedup, suffix_dedup, warc, whitening
from shopstream.llm.shared import table

TOKENIZER = "word_bpe_49k.json"
#: Score from which a document counts as good.
GOOD = 0.3


def fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages).drop("html")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document's notices grant."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the byte-level network; a fifth of the labels is held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    network = quality_model.learn(documents, table(spark, data_dir, "labels"), fold(5) != 0)
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    return quality_model.score(documents, network).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(table(spark, data_dir, "documents")).drop("doc", "copy", "root")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = packing.pack(table(spark, data_dir, "documents"), path)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in documents."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("doc", "copy")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 100 bytes."""
    cut = suffix_dedup.remove_repeated_bytes(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and rule-based verdict for every document."""
    return quality_rules.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    learned = language_id.learn(documents, fold(4) != 2)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    return language_id.identify(documents.select("doc_id", "text"), learned).select("doc_id", held_out.alias("held_out"), "found.*")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words seen before."""
    cut = substring_dedup.remove_repeated_words(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that belong together: the best collocations of each language."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading uncorrelated components of every embedding."""
    made = whitening.whiten(table(spark, data_dir, "embeddings"))
    return made.withColumn("deviation", F.col("deviation").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the web archive that is written of them."""
    path = warc.write_archive(table(spark, data_dir, "pages"))
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
