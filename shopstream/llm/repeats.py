"""Repeated windows: which stretches of a corpus can hold a repeat, and what to cut.

Two operators remove long exact repeats, one over bytes and one over words.
They share the steps here:

1. Every window of the wanted size is given an anchor, the smallest hash among
   the short grams inside it. Equal windows have equal anchors, so a window
   whose anchor occurs once has no repeat. Neighbouring windows mostly share
   their anchor and travel as one row.
2. The text of windows with a repeated anchor is dealt out by anchor. Each task
   reads its share in blocks of whole groups, and a finder compares the windows
   of a block exactly.
3. An anchor with very many occurrences is split into several groups. What is
   still a first occurrence within its group is then compared between groups by
   a 128-bit digest, so that a passage found in a third of all documents never
   has to fit into one task.

A document is known by its id and a hash of its text (64 bits where the id is null). Null ids come first; rows
that repeat id and text count as one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import rolling
from shopstream.llm.shared import written

#: Bytes of text that a finder gets at once, and at which an anchor's group is split.
BLOCK_BYTES = 512 * 1024
KEY = ("doc", "copy")
#: How many of the most frequent anchors have their runs dealt over several tasks; any other anchor has less than a thousandth of all runs.
_FREQUENT = 1000
_SHARES = 64


@dataclass(frozen=True)
class Unit:
    """What windows are made of: bytes or words."""

    size: int
    gram: int
    words: bool

    @property
    def reach(self) -> int:
        return self.size - self.gram + 1

    @property
    def piece_bytes(self) -> int:
        return (self.size + self.reach // 2) * (7 if self.words else 1)


@dataclass
class Block:
    """Windows of some whole groups: piece ``i`` starts at unit ``start[i]`` of
    document number ``doc[i]`` (numbers follow the order of ids) and has ``n[i]``
    windows."""

    text: list[bytes]
    doc: np.ndarray
    start: np.ndarray
    n: np.ndarray


#: Takes a block; returns, for each window in order, whether the block holds an
#: earlier equal one, and the codes of the units of all pieces, joined.
Finder = Callable[[Block], np.ndarray]


def doc_key(doc_id: Column, text: Column) -> list[Column]:
    """Two columns, doc and copy. Documents without an id are told apart by their text alone, so they get the longer hash."""
    copy = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long"))
    return [F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63))).alias("doc"), copy.alias("copy")]


def _codes(text: str | bytes, unit: Unit) -> np.ndarray:
    data = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    return rolling.word_codes(data) if unit.words else data


def _anchor_runs(codes: np.ndarray, unit: Unit) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, first window and number of windows of each run with one anchor."""
    windows = len(codes) - unit.size + 1
    for lo in range(0, windows, rolling.STRETCH):
        part = codes[lo : min(lo + rolling.STRETCH, windows) + unit.size - 1]
        grams = rolling.window_hashes(part if unit.words else rolling.byte_codes()[part], unit.gram)
        least = rolling.sliding_min(grams, unit.reach)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        n = np.diff(np.append(first, len(least)))
        # An anchor that recurs within a run makes at least two runs of it, as windows there can be equal.
        parts = np.maximum(-(-n // unit.reach), np.minimum(n, 1 + _recurs(grams, least[first], first, n, unit.reach)))
        if (parts > 1).any():
            size = np.repeat(-(-n // parts), parts)
            offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * size
            n = np.minimum(np.repeat(n, parts) - offset, size)
            first = np.repeat(first, parts) + offset
            first, n = first[n > 0], n[n > 0]
        yield least[first].view(np.int64), first + lo, n


def _recurs(grams: np.ndarray, anchor: np.ndarray, first: np.ndarray, n: np.ndarray, reach: int) -> np.ndarray:
    """Whether each run of windows holds its anchor more than once."""
    inside = np.arange(reach)
    leftmost = first + (grams[first[:, None] + inside] == anchor[:, None]).argmax(1)
    last = first + n + reach - 2
    rightmost = last - (grams[last[:, None] - inside] == anchor[:, None]).argmax(1)
    return leftmost != rightmost


def anchors(texts: DataFrame, unit: Unit) -> DataFrame:
    """One row per run of windows with one anchor: anchor, doc, copy, start, n."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for doc, copy, text in zip(batch["doc"], batch["copy"], batch["text"], strict=True):
                for anchor, start, n in _anchor_runs(_codes(text, unit), unit):
                    held.append((anchor, np.full(len(n), doc), np.full(len(n), copy), start, n))
                    size += len(n)
                    if size > 200_000:
                        yield _frame(held)
                        held, size = [], 0
            if held:
                yield _frame(held)

    def _frame(held: list) -> pd.DataFrame:
        anchor, doc, copy, start, n = (np.concatenate(x) for x in zip(*held, strict=True))
        return pd.DataFrame({"anchor": anchor, "doc": doc, "copy": copy, "start": start.astype(np.int32), "n": n.astype(np.int16)})

    return texts.mapInPandas(rows, "anchor long, doc long, copy long, start int, n short")


def _pieces(unit: Unit, schema: str) -> Callable:
    """Cuts the text of each run out of its document."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for doc, copy, text, runs in zip(batch["doc"], batch["copy"], batch["text"], batch["runs"], strict=True):
                data = text.encode()
                anchor, groups, start, n = np.asarray(runs, np.int64).reshape(-1, 4).T
                if unit.words:
                    s, e = rolling.word_bounds(np.frombuffer(data, np.uint8))
                    lo, hi = s[start], e[start + n + unit.size - 2]
                else:
                    lo, hi = start, start + n + unit.size - 1
                salt = (start * 31 + doc) % groups
                out += [(a, g, k, doc, copy, i, c, data[x:y]) for a, g, k, i, c, x, y in zip(anchor.tolist(), groups.tolist(), salt.tolist(), start.tolist(), n.tolist(), lo.tolist(), hi.tolist(), strict=True)]
                if len(out) > 20_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=names)

    names = [x.split()[0] for x in schema.split(", ")]
    return rows


def _found(unit: Unit, find: Finder, within_document: bool) -> Callable:
    """Runs the finder over blocks of whole groups of a sorted partition.

    Unless places in one document count, rows with one id are one document to the finder.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            group = (batch["anchor"].ne(batch["anchor"].shift()) | batch["salt"].ne(batch["salt"].shift())).to_numpy()
            ends = batch["piece"].str.len().cumsum().to_numpy()
            if kept and len(batch):
                last = kept[-1].iloc[-1]
                group[0] = (last["anchor"], last["salt"]) != (batch["anchor"].iloc[0], batch["salt"].iloc[0])
            lo = 0
            for i in np.flatnonzero(group):
                if size + ends[i] - len(batch["piece"].iloc[i]) - (ends[lo - 1] if lo else 0) >= BLOCK_BYTES:
                    yield pd.concat([*kept, batch.iloc[lo:i]])
                    kept, size, lo = [], 0, i
            kept.append(batch.iloc[lo:])
            size += ends[-1] - (ends[lo - 1] if lo else 0) if len(batch) else 0
        if kept:
            yield pd.concat(kept)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            if not len(block):
                continue
            number = block.groupby(list(KEY) if within_document else "doc", sort=True).ngroup().to_numpy()
            start, n = block["start"].to_numpy(np.int64), block["n"].to_numpy(np.int64)
            text = block["piece"].tolist()
            later = find(Block(text, number, start, n))
            piece = np.repeat(np.arange(len(n)), n)
            at = start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
            doc, copy = block["doc"].to_numpy(), block["copy"].to_numpy()
            hit = np.flatnonzero(later)
            if len(hit):
                cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(piece[hit]) != 0)) + 1
                first, last = hit[np.concatenate(([0], cut))], hit[np.concatenate((cut - 1, [len(hit) - 1]))]
                yield pd.DataFrame({"doc": doc[piece[first]], "copy": copy[piece[first]], "start": at[first], "stop": at[last] + unit.size, "d1": None, "d2": None})
            split = np.flatnonzero((block["groups"].to_numpy() > 1)[piece] & ~later)
            if len(split):
                d1, d2 = _digests(text, n, unit)
                yield pd.DataFrame({"doc": doc[piece[split]], "copy": copy[piece[split]], "start": at[split], "stop": at[split] + unit.size, "d1": d1[split], "d2": d2[split]})

    return rows


def _digests(text: list[bytes], n: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    out: tuple[list, list] = ([], [])
    for piece, count in zip(text, n, strict=True):
        codes = _codes(piece, unit)
        both = (codes, rolling.mix(codes + np.uint64(7))) if unit.words else (rolling.byte_codes()[codes], rolling.byte_codes(2)[codes])
        for held, x in zip(out, both, strict=True):
            held.append(rolling.window_hashes(x, unit.size)[:count])
    return np.concatenate(out[0]).view(np.int64), np.concatenate(out[1]).view(np.int64)


def repeated_spans(texts: DataFrame, unit: Unit, find: Finder, within_document: bool) -> DataFrame:
    """Stretches to remove: doc, copy and ``spans``, a flat array of starts and ends.

    ``texts`` has doc, copy and a text that is never null. With
    ``within_document`` an earlier place in the same document counts too.
    """
    runs = anchors(texts, unit)
    repeated = written(runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"))
    groups = F.ceil(F.col("times") * unit.piece_bytes / BLOCK_BYTES)
    per_doc = (
        with_times(runs, repeated)
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_list(F.array("anchor", groups, F.col("start").cast("long"), F.col("n").cast("long")))).alias("runs"))
        .join(later_copies(texts), list(KEY), "left_anti")
    )
    schema = "anchor long, groups long, salt long, doc long, copy long, start int, n int, piece binary"
    pieces = texts.join(per_doc, list(KEY)).mapInPandas(_pieces(unit, schema), schema)
    found = written(
        pieces.repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt")
        .mapInPandas(_found(unit, find, within_document), "doc long, copy long, start long, stop long, d1 long, d2 long")
    )
    sure = found.where("d1 is null").select(*KEY, "start", "stop")
    open_ = found.where("d1 is not null")
    order = F.struct("doc", "copy", "start") if within_document else F.struct("doc")
    first = open_.groupBy("d1", "d2").agg(F.min(order).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    more = open_.join(first, ["d1", "d2"]).where(order > F.col("first")).select(*KEY, "start", "stop")
    return sure.union(more).groupBy(*KEY).agg(F.flatten(F.sort_array(F.collect_list(F.array("start", "stop")))).alias("spans"))


def with_times(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The runs whose anchor is in ``repeated``, with its ``times``.

    Runs of the most frequent anchors are dealt over many tasks, each of which gets these anchors' times.
    """
    frequent = F.broadcast(repeated.orderBy(F.desc("times"), "anchor").limit(_FREQUENT).select("anchor", F.lit(True).alias("frequent")))
    share = F.when(F.col("frequent"), F.pmod(F.hash("doc", "start"), F.lit(_SHARES))).otherwise(F.lit(0))
    shares = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(_SHARES - 1))).otherwise(F.array(F.lit(0)))
    times = repeated.join(frequent, "anchor", "left").select("anchor", "times", F.explode(shares).alias("share"))
    dealt = runs.join(frequent, "anchor", "left").withColumn("share", share).drop("frequent")
    return dealt.join(times, ["anchor", "share"]).drop("share")


def later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text is also that of a smaller id."""
    same = [F.xxhash64("text").alias("h"), F.octet_length("text").alias("size")]
    rows = texts.select(*KEY, *same)
    first = rows.groupBy("h", "size").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    return rows.join(first, ["h", "size"]).where("doc > first").select(*KEY).distinct()


def union_mask(spans: np.ndarray | None, size: int) -> np.ndarray:
    """True at each unit that some span covers."""
    edge = np.zeros(size + 1, np.int32)
    if spans is not None and len(spans):
        start, stop = np.asarray(spans, np.int64).reshape(-1, 2).T
        np.add.at(edge, start, 1)
        np.add.at(edge, stop, -1)
    return np.cumsum(edge[:-1]) > 0


def cut_documents(documents: DataFrame, texts: DataFrame, spans: DataFrame, cut: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """``documents`` with a column ``cut``, made by ``cut`` from the columns text, spans and copied."""
    marks = spans.withColumn("copied", F.lit(False)).unionByName(later_copies(texts).withColumn("copied", F.lit(True)), allowMissingColumns=True)
    marks = marks.groupBy(*KEY).agg(F.first("spans", ignorenulls=True).alias("spans"), F.max("copied").alias("copied"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(*doc_key(F.col("doc_id"), text), F.struct("*").alias("row"))
    made = cut(F.coalesce(F.col("row")["text"], F.lit("")), F.col("spans"), F.coalesce("copied", F.lit(False)))
    own = [F.col("row")[c].alias(c) for c in documents.columns if c != "cut"]
    return rows.join(marks, list(KEY), "left").select(*own, made.alias("cut"))
