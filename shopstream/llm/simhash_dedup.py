"""Near-duplicate groups by SimHash and vantage-point trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Fingerprints that differ in at most ``max_bits`` bits
are linked, and linked documents form groups.

Distinct fingerprints are dealt into buckets by blocks of their bits: with one
block more than bits may differ, two linked fingerprints agree in a whole block
and meet in its bucket. A bucket with too many fingerprints is dealt again by
blocks of the bits that are left, so the work for a fingerprint hardly grows
with the corpus.

In a bucket, a vantage-point tree splits fingerprints by Hamming distance to one
of them: the near side takes everything up to ``radius + max_bits``, the far side
everything beyond ``radius``. By the triangle inequality two linked fingerprints
always meet on at least one side, so the leaves hold all links. A task returns
one link per fingerprint rather than all pairs.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import components
from shopstream.llm.repeats import doc_key
from shopstream.llm.shared import written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that a bucket may hold before it is dealt again, and that a task gets.
BUCKET = 50_000
#: How often buckets are dealt again; what is then too large is shared by several tasks.
DEALS = 3
#: Fingerprints in a leaf of a vantage-point tree.
LEAF = 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits as an unsigned number; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, sums = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        total += len(part)
        sums += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > total).tobytes(), "big")


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that leave the least work, or None if no split saves any."""
    best, found = 0.9, None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        share = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_bits)) / len(points)
        work = share[max_bits:] ** 2 + (1 - share[: len(share) - max_bits]) ** 2
        if (radius := int(work.argmin())) < 64 and work[radius] < best:
            best, found = work[radius], (vantage, radius)
    return found


class _Groups:
    """Merges numbered items."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def link_all(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct point, the number of the first point of its group."""
    groups, open_ = _Groups(len(points)), [np.arange(len(points))]
    while open_:
        own = open_.pop()
        values = points[own]
        if len(own) > LEAF and (split := _split(values, max_bits)):
            distance = np.bitwise_count(values ^ split[0])
            open_ += [own[distance <= split[1] + max_bits], own[distance > split[1]]]
            continue
        for lo in range(0, len(own), 256):
            i, j = np.nonzero(np.bitwise_count(values[lo : lo + 256, None] ^ values[None, lo:]) <= max_bits)
            groups.join(own[lo + i], own[lo + j])
    return groups.root


def link_buckets(buckets: np.ndarray, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct points, and for each the number of the first point of its group.

    Only points of one bucket are compared. Small buckets are compared together,
    each point with the next one, the second next, and so on.
    """
    order = np.argsort(buckets, kind="stable")
    distinct, number = np.unique(points[order], return_inverse=True)
    groups = _Groups(len(distinct))
    starts = np.flatnonzero(np.diff(buckets[order], prepend=buckets[order[0]] - 1)) if len(order) else order
    sizes = np.diff(starts, append=len(order))
    for lo, size in zip(starts[sizes > LEAF].tolist(), sizes[sizes > LEAF].tolist(), strict=True):
        own = np.unique(number[lo : lo + size])
        groups.join(own, own[link_all(distinct[own], max_bits)])
    left = np.repeat(np.where(sizes > LEAF, 1, sizes), sizes) - (np.arange(len(order)) - np.repeat(starts, sizes))
    own, step = np.flatnonzero(left > 1), 1
    while len(own):
        a, b = number[own], number[own + step]
        near = np.bitwise_count(distinct[a] ^ distinct[b]) <= max_bits
        groups.join(a[near], b[near])
        step += 1
        own = own[left[own] > step]
    return distinct, groups.root


def _blocks(taken: int, count: int) -> list[int]:
    """Masks of the bits in ``taken`` and one of ``count`` blocks of the others."""
    free = [1 << k for k in range(64) if not taken >> k & 1]
    return [taken | sum(free[k * len(free) // count : (k + 1) * len(free) // count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal(points: DataFrame, max_bits: int) -> DataFrame:
    """Buckets of the distinct longs in ``points.fp``: fp, mask, value (the bits that the bucket shares) and parts.

    ``parts`` is null but for buckets that are too large after all deals.
    """
    masks = _blocks(0, max_bits + 1)
    lists = lambda own: F.array(*(F.lit(_signed(m)).cast("long") for m in own))
    value = F.col("fp").bitwiseAND(F.col("mask")).alias("value")
    dealt = points.select("fp", F.explode(lists(masks)).alias("mask")).select("fp", "mask", value)
    for again in range(DEALS + 1):
        large = written(dealt.groupBy("mask", "value").agg(F.count("*").alias("rows")).where(F.col("rows") > BUCKET))
        if large.isEmpty():
            return dealt.withColumn("parts", F.lit(None).cast("long"))
        sized = dealt.join(large, ["mask", "value"], "left")
        if again == DEALS or len(masks) > 100:
            break
        finer = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)).cast("long"), lists(_blocks(m, max_bits + 1)))))
        masks = [n for m in masks for n in _blocks(m, max_bits + 1)]
        next_ = F.when(F.col("rows").isNull(), F.array("mask")).otherwise(finer[F.col("mask")])
        dealt = written(sized.select("fp", F.explode(next_).alias("mask")).select("fp", "mask", value))
    return sized.select("fp", "mask", "value", F.ceil(2 * F.col("rows") / BUCKET).alias("parts"))


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all groups of the distinct longs in ``points.fp``."""

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        distinct, root = link_buckets(batch["bucket"].to_numpy(np.int64), batch["fp"].to_numpy(np.int64).view(np.uint64), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": distinct[linked].view(np.int64), "b": distinct[root[linked]].view(np.int64)})

    tasks = max(1, points.count() * (max_bits + 1) // BUCKET)
    dealt = deal(points, max_bits)
    # A bucket in several parts has a task for each two of them.
    own = F.pmod(F.xxhash64("fp", F.lit(1)), "parts")
    others = F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    shared = dealt.select("*", F.explode(others).alias("other"))
    bucket = F.xxhash64("mask", "value", F.least(own, "other"), F.greatest(own, "other"))
    task = F.when(F.col("parts").isNull(), F.pmod("bucket", F.lit(tasks))).otherwise(F.col("bucket"))
    return shared.withColumn("bucket", bucket).select("fp", "bucket", task.alias("task")).groupBy("task").applyInPandas(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id, its key (doc, copy) and root.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; ``root`` is a number that only its group has. A null text counts as empty, texts without words
    have fingerprint zero and are linked like any other. Ids may repeat or be
    null; a group of null ids only has a null component_id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = written(documents.select("doc_id", *doc_key(F.col("doc_id"), text), fingerprints(text).alias("fp")))
    classes = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = components.roots(fingerprint_links(classes.select("fp"), max_bits))
    classes = classes.join(links, classes["fp"] == links["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("fp", "component_id", "root")
    return rows.join(named, "fp").select("doc_id", "doc", "copy", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "root")
