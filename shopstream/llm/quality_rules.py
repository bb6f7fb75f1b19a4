"""Rule-based quality filter: simple text measures and an n-gram likelihood ratio.

Hashed word n-grams of trusted documents and of the raw corpus give two
multinomial distributions. A document is kept when the mean log ratio of its
n-grams, trusted to raw, reaches a threshold. Everything runs in built-in Spark
expressions; only the two distributions, of a fixed number of buckets, reach the
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import WHITE_SPACE

BUCKETS = 1 << 14
SYMBOLS = "#*$%&|<>"
#: Mean log ratio that a kept document has at least.
THRESHOLD = -0.08
#: Bits of a packed long that hold a word's position.
_POSITION_BITS = 24


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def word_hashes(text: Column) -> Column:
    """A hash of each word, in text order."""
    return F.transform(words(text), lambda x: F.xxhash64(x))


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in 3-word windows that the text holds twice or more.

    Expects a column ``words`` of word hashes. Window hashes are sorted with their
    positions, so repeats are neighbours, and the positions they cover are
    counted; the work per text is n log n.
    """
    at = lambda i: F.get(F.col("words"), i)
    windows = F.when(F.size("words") > 2, F.transform(F.slice("words", 1, F.size("words") - 2), lambda x, i: F.xxhash64(x, at(i + 1), at(i + 2)))).otherwise(F.array().cast("array<long>"))
    low = (1 << _POSITION_BITS) - 1
    packed = F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    high = lambda x: F.shiftright(x, _POSITION_BITS)
    # Few windows are left that share the packed part of their hash with a neighbour.
    close = F.filter("packed", lambda x, i: (high(x) == high(F.get(F.col("packed"), i - 1))) | (high(x) == high(F.get(F.col("packed"), i + 1))))
    close = F.transform(close, lambda x: x.bitwiseAND(F.lit(low)).cast("int"))
    # Texts with more words than a packed position can hold are sorted as pairs.
    wide = F.transform(F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("int").alias("i")))), lambda x: x["i"])
    close = F.when(F.size("windows") <= low, F.array_sort(F.transform(close, lambda i: F.struct(F.get(F.col("windows"), i).alias("h"), i.alias("i"))))["i"]).otherwise(wide)
    same = lambda i, j: F.get(F.col("windows"), F.get(F.col("close"), i)) == F.get(F.col("windows"), F.get(F.col("close"), j))
    places = F.sort_array(F.filter("close", lambda _, i: same(i, i - 1) | same(i, i + 1)))
    covered = F.aggregate("places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return df.withColumn("windows", windows).withColumn("packed", packed).withColumn("close", close).withColumn("places", places).withColumn("n_repeat_words", covered).drop("windows", "packed", "close", "places")


def _buckets(hashes: Column) -> Column:
    """Bucket of each word and of each pair of neighbouring words."""
    bucket = lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return F.concat(F.transform(hashes, bucket), F.transform(hashes, lambda x, i: bucket(F.xxhash64(x, F.get(hashes, i + 1)))))


def log_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency, for each bucket.

    Raw frequencies count all documents. Trusted ones count all documents that
    ``labels`` marks with quality 1, and are smoothed towards the raw ones.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("trusted_id"), F.lit(0).cast("long").alias("trusted_spread")).distinct()
    # Documents without an id match no label; their texts deal them over the tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    text = documents.select("doc_id", spread.alias("spread"), F.coalesce("text", F.lit("")).alias("text"))
    # Both sides grow with the corpus, so the labels are dealt out and not sent to every task.
    found = text.join(good.hint("shuffle_hash"), (F.col("doc_id") == F.col("trusted_id")) & (F.col("spread") == F.col("trusted_spread")), "left")
    rows = found.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), word_hashes(F.col("text")).alias("words")).select("good", F.explode(_buckets(F.col("words"))).alias("bucket"))
    counts = np.zeros((BUCKETS, 2))
    for row in rows.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("good")).collect():
        counts[row.bucket] = row.raw, row.good
    raw = (counts[:, 0] + 1) / (counts[:, 0].sum() + BUCKETS)
    target = (counts[:, 1] + BUCKETS * raw) / (counts[:, 1].sum() + BUCKETS)
    return np.log(target / raw)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its measures and verdicts.

    doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or more than half of them in
    repeated 3-word windows), log_ratio (mean over the text's words and word
    pairs; 0 without words), kept. A null text has no words. Rows may repeat;
    each gets its own result.
    """
    ratios = F.lit(log_ratios(documents, labels))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        word_hashes(text).alias("words"),
        _without(text, WHITE_SPACE).alias("word_chars"),
        (F.length(text).cast("long") - _without(text, SYMBOLS)).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
    )
    total = F.aggregate(_buckets(F.col("words")), F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    n = F.size("words").cast("long")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return (
        with_repeated_words(rows)
        .withColumns({"n_words": n, "base_failed": failed, "log_ratio": F.when(n > 0, total / (2 * n)).otherwise(0.0)})
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_ratio", (~F.col("base_failed") & (F.col("log_ratio") >= threshold)).alias("kept"))
    )
