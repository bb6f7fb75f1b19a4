"""Turns raw documents into packed training sequences, one stage after another.

Every stage works on all rows that the stage before it kept, and its result is
written as Parquet before the next one reads it, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontamination, language_id, packing, simhash_dedup, suffix_dedup
from shopstream.llm.repeats import doc_key
from shopstream.llm.shared import table, written

TOKENIZER = "word_bpe_49k.json"
#: Stands for a text's own replacement characters while broken ones are removed; no text has these two code points.
_OWN = "\ufdd0\ufdd1"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter; a recognised language fills a missing ``lang``.

    Null texts and texts without letters go. Where no language can be learned,
    ``lang`` stays null.
    """
    found = language_id.identify(docs, language_id.learn(docs))
    lang = F.coalesce("lang", F.nullif(F.col("found")["lang_pred"], F.lit(language_id.UNKNOWN)))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", lang).drop("found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    first = groups.groupBy("root").agg(F.min(F.struct("doc", "copy")).alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), *doc_key(F.col("doc_id"), F.coalesce("text", F.lit(""))))
    return rows.join(first, ["doc", "copy"]).dropDuplicates(["doc", "copy"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the byte strings that stand earlier in the corpus.

    A character that a cut runs through goes whole; replacement characters that
    were in the text stay. Documents of which only
    white space is left go too.
    """
    cut = F.col("cut")
    broken, own = F.lit("\ufffd"), F.lit(_OWN)
    valid = F.make_valid_utf8(F.replace(cut["kept"].cast("string"), broken, own))
    left = F.replace(F.replace(valid, broken, F.lit("")), own, broken)
    text = F.when(cut["n_removed"] == 0, F.col("text")).otherwise(left)
    rows = suffix_dedup.remove_repeated_bytes(docs).withColumn("text", text).drop("cut")
    return rows.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc", "copy")
    rows = docs.select(F.struct("*").alias("row"), *doc_key(F.col("doc_id"), F.coalesce("text", F.lit(""))))
    return rows.join(leaks, ["doc", "copy"], "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated-string removal", without_repeats),
    ("benchmark decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences' pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
