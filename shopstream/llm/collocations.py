"""Phrases whose words stand together far more often than chance would have it.

Every word is read once, together with the four that follow it in its piece of
text, as the columns w1 to w5; behind the end of the piece they stay null. Only
these longest windows are counted. A ROLLUP over the columns then sums them to
the counts of all shorter phrases, as each phrase starts some window.

Most windows are too rare to matter. A phrase with ``min_count`` occurrences
holds only pairs of neighbouring words with as many, so the pairs are counted
first, by their hashes, and windows end where a rarer pair begins. The frequent
pairs are kept as a Bloom filter of fixed size. Its false hits lengthen some
windows and change no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import rolling
from shopstream.llm.shared import written

#: Words of the longest phrases.
LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
UNKNOWN = "und"
#: Characters that end a piece of text.
MARKS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text that are counted at once.
STRETCH = 4 << 20
#: Bits of the filter of frequent pairs; 8 MB go to every task, whatever the corpus.
FILTER_BITS = 1 << 26

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[list(MARKS)] = ord("\n")
_FIRST, _SECOND = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


class Words:
    """The words of a stretch of texts, in order."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = _PLAIN[np.frombuffer(b"\n".join(texts), np.uint8)]
        self.starts, self.ends = rolling.word_bounds(self.data)
        piece = np.cumsum(self.data == ord("\n"), dtype=np.int32)[self.starts]
        #: Whether a word and the next one stand in the same piece.
        self.joined = piece[1:] == piece[:-1]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.lang = np.repeat(np.arange(len(langs), dtype=np.int32), np.diff(np.searchsorted(self.starts, begins)))
        self.langs = langs

    def pairs(self) -> np.ndarray:
        """A hash of each word, the next one and the language."""
        codes = rolling.word_codes(self.data)
        own = np.array([zlib.crc32(x.encode()) for x in self.langs], np.uint64)[self.lang]
        return rolling.mix(codes[:-1] * _FIRST + codes[1:] * _SECOND + own[:-1])

    def encoded(self) -> pa.DictionaryArray:
        """The words as strings, each distinct one stored once."""
        size = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] = 1
        inside[self.ends] -= 1
        letters = self.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(size), pa.py_buffer(letters)).dictionary_encode()


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts that end with a mark; where none comes in time, the rest stays whole."""
    lo = 0
    while len(text) - lo > STRETCH:
        hi = max(text.rfind(bytes([mark]), lo, lo + STRETCH) for mark in MARKS) + 1
        if hi <= lo:
            break
        yield text[lo:hi]
        lo = hi
    yield text[lo:]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    langs: list[str] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part in _parts(text.as_buffer().to_pybytes()):
                if size and size + len(part) > STRETCH:
                    yield Words(langs, texts)
                    langs, texts, size = [], [], 0
                langs.append(lang.as_py())
                texts.append(part)
                size += len(part)
    if size:
        yield Words(langs, texts)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _stretches(batches):
        pairs, times = np.unique(words.pairs()[words.joined], return_counts=True)
        yield pa.record_batch({"pair": pairs.view(np.int64), "times": times.astype(np.int64)})


def _bits(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64(FILTER_BITS - 1)
    return pair & low, (pair >> np.uint64(32)) & low


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bloom filter of the pairs that occur ``min_count`` times, as 64-bit words."""
    pairs = texts.mapInArrow(_count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    # Writing them frees the disk of their shuffle before the windows are counted.
    pairs = written(pairs.where(F.col("times") >= min_count))
    low = F.lit(FILTER_BITS - 1)
    bits = pairs.select(F.explode(F.array(F.col("pair").bitwiseAND(low), F.shiftrightunsigned("pair", 32).bitwiseAND(low))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    # At most FILTER_BITS / 64 rows.
    rows = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _count_windows(known: Callable[[], np.ndarray]) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known()
        for words in _stretches(batches):
            n = len(words.starts)
            if not n:
                continue
            more = words.joined.copy()
            for bit in _bits(words.pairs()):
                more &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).view(np.int64).astype(bool)
            more = np.append(more, np.zeros(LONGEST, bool))
            encoded = words.encoded()
            ids = np.append(encoded.indices.to_numpy(), np.zeros(LONGEST, np.int32))
            columns, reaches = {"lang": words.lang}, np.ones(n, bool)
            for i, name in enumerate(COLUMNS):
                columns[name] = pa.array(ids[i : i + n], mask=~reaches)
                reaches = reaches & more[i : i + n]
            counted = pa.table(columns).group_by(["lang", *COLUMNS], use_threads=False).aggregate([([], "count_all")])
            texts = {c: encoded.dictionary.take(counted[c].combine_chunks()) for c in COLUMNS}
            lang = pa.array(words.langs).take(counted["lang"].combine_chunks())
            yield from pa.table({"lang": lang, **texts, "times": counted["count_all"]}).to_batches(50_000)

    return rows


def phrase_counts(documents: DataFrame, min_count: int) -> DataFrame:
    """Occurrences of all phrases of up to five words with ``min_count`` of them.

    lang, phrase, size (its words), times. The row of each language with size 0
    counts all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known = documents.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count))
    windows = texts.mapInArrow(_count_windows(lambda: known.value), ", ".join(["lang string", *(f"{c} string" for c in COLUMNS), "times long"]))
    summed = windows.rollup("lang", *COLUMNS).agg(F.sum("times").alias("times"), F.grouping_id().alias("left_out"))
    words = F.array_compact(F.array(*COLUMNS))
    size = LONGEST - F.bit_count("left_out")
    # Where a padded column is the last one, the sum repeats that of a shorter phrase.
    real = (size >= 0) & (F.size(words) == size) & ((F.col("times") >= min_count) | (size == 0))
    return summed.where(real).select("lang", F.array_join(words, " ").alias("phrase"), size.cast("int").alias("size"), "times")


def mine_collocations(documents: DataFrame, min_count: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    ``documents`` has text and lang; a null lang counts as ``und``, a null or
    empty text has no words, and rows that repeat count again. Letters A to Z are
    lower-cased. Phrases do not run across marks (``. , ; : ! ?``) or lines.

    A phrase of two to five words that occurs at least ``min_count`` times scores
    floor(1000 * a * n / (l * r)): a, l and r are the occurrences of the phrase and
    of its two parts, n the words of the language. Of all cuts into two parts the one
    with the lowest score counts, of equal ones the first. A phrase is dropped if
    some longer one holds it and occurs at least ``absorbed_percent`` percent as often.

    Columns: lang, rank, phrase, a, l, r, n, score. Equal scores are ranked by a,
    then by phrase. Without words there are no rows.
    """
    counts = written(phrase_counts(documents, min_count))
    found = counts.where("size >= 2").withColumn("words", F.split("phrase", " "))

    # A longer phrase occurs at most as often as the phrases between, so one word more is enough to look at.
    inner = F.explode(F.array(F.slice("words", 1, F.col("size") - 1), F.slice("words", 2, F.col("size") - 1)))
    longer = found.where("size >= 3").select("lang", inner.alias("words"), "times")
    longer = longer.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("times").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("times"), F.lit(True)))

    cuts = kept.select("lang", "phrase", F.col("times").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    cuts = cuts.join(counts.where("size = 0").select("lang", F.col("times").alias("n")), "lang")
    exact = {x: F.col(x).cast("decimal(18,0)") for x in "alrn"}
    score = F.call_function("div", 1000 * (exact["a"] * exact["n"]), exact["l"] * exact["r"])
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
