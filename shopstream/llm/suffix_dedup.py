"""Removal of repeated byte strings with suffix arrays.

Every byte covered by a string of ``min_bytes`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same document) is removed.
Strings are judged on the input, not on what is left of it.

The suffix array is built in two stages. Only suffixes smaller than their
successor are sorted directly; one scan over the buckets of first bytes then
puts every other suffix in its place. Neighbours in the array whose common
prefix reaches ``min_bytes`` hold the same string. ``repeats`` finds the
stretches of the corpus that can hold a repeat and deals them out, so an array
covers about half a megabyte of text that belongs together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import repeats
from shopstream.llm.repeats import Block, Unit

MIN_BYTES = 100
#: Symbols that the first naming of a block covers (nine bits each).
_NAMED = 7
#: Beyond the last byte of any text.
_END = (1 << 31) - 1


def _names(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
    out = np.empty(len(keys), np.int64)
    out[order] = new
    return out


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), values.dtype)))


def block_names(text: np.ndarray) -> np.ndarray:
    """Order-preserving names of the 14 symbols from each position on.

    ``text`` holds symbols from 0 to 256.
    """
    key = text.astype(np.int64)
    key = key << 9 | _ahead(key, 1)
    pair = key
    key = key << 18 | _ahead(key, 2)
    key = (key << 18 | _ahead(pair, 4)) << 9 | _ahead(text.astype(np.int64), 6)
    name = _names(key)
    return _names(name << 32 | _ahead(name, _NAMED))


def suffix_array(text: np.ndarray, depth: int, names: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` symbols at least."""
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    names = block_names(text) if names is None else names
    runs = np.concatenate(([0], np.flatnonzero(text[1:] != text[:-1]) + 1))
    head = text[runs]
    smaller = np.repeat(np.append(head[:-1] < head[1:], False), np.diff(np.append(runs, n)))

    # Stage one: sort the suffixes that are smaller than their successor.
    step = 2 * _NAMED
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(names[direct], kind="stable")]
    group = names[direct]
    done = step
    tied = np.arange(len(direct))
    padded = np.concatenate((names, np.zeros(depth + 2 * step, names.dtype)))
    while done < depth and len(tied):
        same = group[tied]
        twin = np.zeros(len(tied), bool)
        twin[1:] = (same[1:] == same[:-1]) & (np.diff(tied) == 1)
        twin[:-1] |= twin[1:].copy()
        tied = tied[twin]
        key = padded[direct[tied] + done]
        same = group[tied]
        order = np.lexsort((key, same))
        direct[tied] = direct[tied][order]
        key = key[order]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (same[1:] != same[:-1])
        # A group is named by the place of its first member, which keeps the order of groups.
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        done += step

    # Stage two: scan the buckets; each suffix read places the one before it, if that is larger.
    counts = np.bincount(text, minlength=257)
    start = np.concatenate(([0], np.cumsum(counts)))
    direct_counts = np.bincount(text[direct], minlength=257)
    out = np.empty(n, np.int64)
    direct_at = np.concatenate(([0], np.cumsum(direct_counts)))
    free = start[:-1].copy()

    def place(read: np.ndarray) -> None:
        before = read[read > 0] - 1
        before = before[~smaller[before]]
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        cut = np.concatenate(([0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, [len(symbols)]))
        for lo, hi in zip(cut[:-1], cut[1:], strict=True):
            if hi > lo:
                s = symbols[lo]
                out[free[s] : free[s] + hi - lo] = before[lo:hi]
                free[s] += hi - lo

    place(np.array([n]))
    for s in np.flatnonzero(counts):
        read = start[s]
        while read < free[s]:
            upto = free[s]
            place(out[read:upto].copy())
            read = upto
        own = direct[direct_at[s] : direct_at[s + 1]]
        out[start[s + 1] - len(own) : start[s + 1]] = own
        place(own)
    return out


def shares_prefix(order: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix and its neighbour before have ``length`` symbols in common."""
    step = 2 * _NAMED
    padded = np.concatenate((names, np.full(length, -1, names.dtype)))
    same = np.zeros(len(order), bool)
    near = np.arange(1, len(order))
    for at in [*range(0, length - step, step), length - step]:
        near = near[padded[order[near] + at] == padded[order[near - 1] + at]]
    same[near] = True
    return same


def _finder(min_bytes: int):
    def later(block: Block) -> np.ndarray:
        # Equal pieces share one place in the array.
        numbers: dict[bytes, int] = {}
        of = np.array([numbers.setdefault(t, len(numbers)) for t in block.text])
        n = np.array([len(t) for t in numbers]) - min_bytes + 1
        text = np.frombuffer(b"\0".join(numbers) + b"\0", np.uint8).astype(np.int64) + 1
        sizes = n + min_bytes - 1
        begin = np.cumsum(sizes + 1) - sizes - 1
        text[begin + sizes] = 0
        before = np.cumsum(n) - n
        window = np.full(len(text), -1)
        window[np.repeat(begin - before, n) + np.arange(n.sum())] = np.arange(n.sum())
        names = block_names(text)
        order = suffix_array(text, min_bytes, names)
        # Suffixes with a long common prefix start with one string. A string that
        # runs past its piece holds a zero, and equals no window.
        own = window[order]
        string = np.empty(n.sum(), np.int64)
        string[own[own >= 0]] = np.cumsum(~shares_prefix(order, names, min_bytes))[own >= 0]

        offset = np.arange(block.n.sum()) - np.repeat(np.cumsum(block.n) - block.n, block.n)
        place = np.repeat((block.doc << 32) + block.start, block.n) + offset
        string = string[np.repeat(before[of], block.n) + offset]
        first = np.full(len(order) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, string, place)
        return place > first[string]

    return later


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """All rows and columns of ``documents``, with these columns after them in ``cut``.

    - ``kept``: the remaining bytes (binary; it can end inside a character)
    - ``n_bytes``, ``n_removed``, ``n_spans``: bytes before, bytes removed, and
      the number of maximal removed runs

    A null text counts as empty. A null id counts as smaller than all others,
    and rows that repeat both id and text as one document, each of which keeps
    the same bytes. ``min_bytes`` is 32 or more.
    """
    if min_bytes < 32:
        raise ValueError("min_bytes must be 32 or more")
    unit = Unit(min_bytes, min(18, min_bytes // 2), words=False)
    texts = documents.select(*repeats.doc_key(F.col("doc_id"), _text()), _text().alias("text"))
    spans = repeats.repeated_spans(texts, unit, _finder(min_bytes), within_document=True)
    ranges = spans.select(*repeats.KEY, F.pandas_udf(_kept_ranges, RANGES)("spans").alias("spans"))
    return repeats.cut_documents(documents, texts, ranges, _cut(min_bytes))


def _text():
    return F.coalesce(F.col("text"), F.lit(""))


RANGES = "array<struct<at: int, size: int>>"


def _kept_ranges(spans: pd.Series) -> pd.Series:
    """What lies before, between and after the maximal runs that the spans cover."""
    out = []
    for s in spans:
        start, stop = np.asarray(s, np.int64).reshape(-1, 2).T
        order = np.argsort(start, kind="stable")
        start, reached = start[order], np.maximum.accumulate(stop[order])
        new = np.flatnonzero(start[1:] > reached[:-1]) + 1
        at = np.concatenate(([0], reached[new - 1], reached[-1:]))
        until = np.concatenate((start[:1], start[new], [_END]))
        out.append([{"at": a, "size": n} for a, n in zip(at.tolist(), (until - at).tolist(), strict=True)])
    return pd.Series(out)


def _cut(min_bytes: int):
    def cut(text: Column, ranges: Column, copied: Column) -> Column:
        data, size = text.cast("binary"), F.octet_length(text).cast("long")
        whole = copied & (size >= min_bytes)
        parts = F.transform(ranges, lambda r: F.hex(F.substring(data, r["at"] + 1, r["size"])))
        kept = F.when(whole, F.lit(b"")).when(ranges.isNull(), data).otherwise(F.unhex(F.array_join(parts, "")))
        runs = F.when(whole, 1).when(ranges.isNull(), 0).otherwise(F.size(ranges) - 1)
        return F.struct(kept.alias("kept"), size.alias("n_bytes"), (size - F.octet_length(kept)).alias("n_removed"), runs.cast("long").alias("n_spans"))

    return cut
