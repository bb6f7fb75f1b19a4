"""Benchmark leaks in training documents, found with a BM25 index of the test items.

Every document is cut into overlapping passages, long enough that each item fits
whole into one, and each passage is a query. A block-max WAND search returns all
items whose score reaches a share of what the item's own text would score. A
match counts once the item's question and its answer both overlap the passage.

The index is small next to the corpus and is broadcast in shards of a fixed
number of items. No passage leaves its task.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an item's own score that a passage has to reach.
SHARE = 0.7
#: Share of the question's, and of the answer's, word shingles that a passage has to hold.
OVERLAP = 0.8
SHINGLE_WORDS = 5
#: Items of a shard of the index.
SHARD = 20_000
_K1, _B = 1.2, 0.75
_BLOCK = 64
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words: those of its last sentence are the answer, or the last third if it has one sentence."""
    parts = [w for s in re.split(r"(?<=[.!?:])\s+|\n", text) if (w := words_of(s))]
    if len(parts) > 1:
        return [w for part in parts[:-1] for w in part], parts[-1]
    own = parts[0] if parts else []
    cut = len(own) - len(own) // 3
    return own[:cut], own[cut:]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[k:] for k in range(size)))) if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of a part's shingles that the passage holds; 1 for an empty part."""
    own = shingles(part)
    if not own:
        return 1.0
    size = len(next(iter(own)))
    return len(own.intersection(zip(*(passage[k:] for k in range(size))))) / len(own)


@dataclass(frozen=True)
class Statistics:
    """Of all items, so that a match does not depend on the shard that an item is in."""

    items: int
    mean: float
    longest: int


class Index:
    """Items' words with BM25 weights, as shares of each item's own score.

    ``holds`` has the number of all items that hold a word, for the words in ``items``.
    """

    def __init__(self, items: list[tuple[int, str]], holds: dict[str, int], of_all: Statistics, share: float = SHARE):
        self.share = share
        self.items = [(i, *question_and_answer(t)) for i, t in items]
        counts = [Counter(q + a) for _, q, a in self.items]
        length = [sum(c.values()) for c in counts]
        mean, self.longest = of_all.mean, of_all.longest
        rare = {w: math.log(1 + (of_all.items - n + 0.5) / (n + 0.5)) for w, n in holds.items()}
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.signs: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.needed: list[float] = []
        for k, c in enumerate(counts):
            weight = {w: rare[w] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length[k] / mean)) for w, n in c.items()}
            own = sum(weight.values())
            for w in weight:
                weight[w] /= own
                self.postings[w].append((k, weight[w]))
            # An item's rarest words, with over half of its weight, are its signs. A
            # passage that reaches the threshold holds a known part of them.
            held = 0.0
            for w in sorted(weight, key=lambda w: (holds[w], -len(w), w)):
                self.signs[w].append((k, weight[w]))
                held += weight[w]
                if held > 0.6:
                    break
            self.needed.append(share - (1 - held) - 1e-9)
        #: For each word, the last item and the largest weight of every block of postings.
        self.blocks = {w: ([p[min(i + _BLOCK, len(p)) - 1][0] for i in range(0, len(p), _BLOCK)], [max(x for _, x in p[i : i + _BLOCK]) for i in range(0, len(p), _BLOCK)]) for w, p in self.postings.items()}

    def search(self, passage: set[str]) -> list[tuple[int, float]]:
        """All items that reach the threshold, with their scores, by block-max WAND."""
        least = self.share - 1e-9
        # A cursor: current item, place in the postings, postings, largest weight, blocks.
        cursors = [[self.postings[w][0][0], 0, self.postings[w], max(self.blocks[w][1]), self.blocks[w]] for w in passage if w in self.postings]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = 0.0
            for pivot, c in enumerate(cursors):
                bound += c[3]
                if bound >= least:
                    break
            else:
                break  # no item left can reach the threshold
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            inside, after = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
            for c in cursors[: pivot + 1]:
                ends, tops = c[4]
                if (b := bisect_left(ends, item)) < len(ends):
                    inside += tops[b]
                    after = min(after, ends[b] + 1)
            if inside >= least:
                score = 0.0
                for c in cursors[: pivot + 1]:
                    _seek(c, item)
                    if c[0] == item:
                        score += c[2][c[1]][1]
                if score >= least:
                    found.append((item, score))
                after = item + 1
            for c in cursors[: pivot + 1]:
                _seek(c, max(after, item + 1))
            cursors = [c for c in cursors if c[1] < len(c[2])]
        return found

    def matches(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Best score, question overlap and answer overlap of each item found in the text."""
        words = words_of(text)
        signs = self.signs
        at = [i for i, w in enumerate(words) if w in signs]
        if not at:
            return {}
        out: dict[int, tuple[float, float, float]] = {}
        step = self.longest
        for lo in range(0, max(1, len(words) - step), step):
            seen = {words[i] for i in at[bisect_left(at, lo) : bisect_left(at, lo + 2 * step)]}
            weight: dict[int, float] = defaultdict(float)
            for w in seen:
                for k, x in signs[w]:
                    weight[k] += x
            if not any(x >= self.needed[k] for k, x in weight.items()):
                continue
            passage = words[lo : lo + 2 * step]
            for k, score in self.search(set(passage)):
                item, question, answer = self.items[k]
                q, a = overlap(question, passage), overlap(answer, passage)
                if q >= OVERLAP and a >= OVERLAP:
                    out[item] = max(out.get(item, (0.0, 0.0, 0.0)), (score, q, a))
        return out


def _seek(cursor: list, item: int) -> None:
    """Moves a cursor to the first posting of ``item`` or a later one."""
    cursor[1] = bisect_left(cursor[2], (item,), cursor[1])
    cursor[0] = cursor[2][cursor[1]][0] if cursor[1] < len(cursor[2]) else 1 << 60


def _shards(benchmark: DataFrame, size: int) -> Iterator[tuple[list[tuple[int, str]], dict[str, int], Statistics]]:
    """The items in parts of ``size``, with how many of all items hold each of a part's words."""
    split = F.pandas_udf(lambda texts: texts.map(words_of), "array<string>")
    items = benchmark.where("text is not null").select("item_id", "text").distinct().withColumn("words", split("text")).where(F.size("words") > 0)
    of_all = Statistics(*items.agg(F.count("*"), F.coalesce(F.avg(F.size("words")), F.lit(1.0)), F.coalesce(F.max(F.size("words")), F.lit(1))).first())
    held = items.select("item_id", "text", F.explode(F.array_distinct("words")).alias("word"))
    counted = held.join(held.groupBy("word").agg(F.count("*").alias("n")), "word").groupBy("item_id", "text").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    rows: list[tuple[int, str]] = []
    holds: dict[str, int] = {}
    for row in counted.orderBy("item_id", "text").toLocalIterator():
        rows.append((row.item_id, row.text))
        holds.update((w.word, w.n) for w in row.words)
        if len(rows) == size:
            yield rows, holds, of_all
            rows, holds = [], {}
    if rows:
        yield rows, holds, of_all


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SHARE, shard: int = SHARD) -> DataFrame:
    """One row per document and test item found in it.

    doc_id, item_id, score (share of the item's own BM25 score), question_overlap,
    answer_overlap, and the document's key (doc, copy). Null and empty texts, on
    either side, match nothing. Rows may repeat; so do their matches. Ids may be
    null.
    """
    from shopstream.llm.repeats import doc_key

    schema = "doc_id long, doc long, copy long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = documents.where("text is not null").select("doc_id", *doc_key(F.col("doc_id"), F.col("text")), "text")
    spark, found = documents.sparkSession, None
    for items in _shards(benchmark, shard):
        index = spark.sparkContext.broadcast(Index(*items, share))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = [(None if pd.isna(d) else int(d), k, c, i, *m) for d, k, c, t in zip(batch["doc_id"], batch["doc"], batch["copy"], batch["text"], strict=True) for i, m in index.value.matches(t).items()]
                made = pd.DataFrame(out, columns=[x.split()[0] for x in schema.split(", ")])
                yield made.astype({"doc_id": "Int64", "item_id": "Int64"})

        part = texts.mapInPandas(search, schema)
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], schema)
