"""Removal of repeated word sequences with fixed-block anchors.

Every word covered by a window of ``min_words`` words whose sequence also
starts in a document with a smaller id is removed. Windows are judged on the
input.

Each document is cut into non-overlapping reference blocks of half a window, so
that every window holds at least one whole block. The blocks are indexed by
hash. Every rolling stretch of the same length is looked up in that index, and a
hit in a document with a smaller id is extended word by word on both sides, as
far as both texts agree. Stretches that reach the length of a window are
repeats; those of neighbouring blocks make up the maximal repeat. ``repeats``
brings the windows that can match into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import repeats, rolling
from shopstream.llm.repeats import Block, Unit

MIN_WORDS = 50
CUT = "struct<kept: string, n_words: long, n_removed: long>"


class _Index:
    """Reference blocks by hash; those of one hash stand together, smaller documents first.

    Blocks with equal words around them, as far as a window reaches, are kept once.
    """

    def __init__(self, hashes: np.ndarray, around: np.ndarray, doc: np.ndarray, at: np.ndarray):
        order = np.lexsort((doc, around, hashes))
        h, a = hashes[order], around[order]
        new = np.ones(len(order), bool)
        new[1:] = (h[1:] != h[:-1]) | (a[1:] != a[:-1])
        order = order[new]
        order = order[np.lexsort((doc[order], hashes[order]))]
        self.doc, self.at = doc[order], at[order]
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.stop = np.append(self.first[1:], len(order))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes are indexed, and the first and last place of their blocks."""
        if not len(self.hashes):
            return (np.empty(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[at] == hashes)
        return hit, self.first[at[hit]], self.stop[at[hit]]


def _agree(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, room: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, going by ``step``, at most ``room``."""
    same, open_, k = np.zeros(len(a), np.int64), np.flatnonzero(room > 0), 0
    while len(open_):
        open_ = open_[words[a[open_] + k * step] == words[b[open_] + k * step]]
        k += 1
        same[open_] = k
        open_ = open_[room[open_] > k]
    return same


def _finder(min_words: int):
    block_words = min_words // 2
    reach = min_words - block_words

    def later(block: Block) -> np.ndarray:
        words = np.concatenate([rolling.word_codes(np.frombuffer(t, np.uint8)) for t in block.text])
        sizes = block.n + min_words - 1
        begin = np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(sizes)), sizes)
        doc, place = block.doc[piece], np.arange(len(words))
        # Words before a stretch that starts here and after it, within its piece and a window's reach.
        before = np.minimum(place - begin[piece], reach)
        after = np.minimum((begin + sizes)[piece] - place - block_words, reach)

        stretches = rolling.window_hashes(words, block_words)
        whole = np.flatnonzero(after[: len(stretches)] >= 0)
        blocks = whole[(block.start[piece[whole]] + whole - begin[piece[whole]]) % block_words == 0]
        around = rolling.range_hashes(words, blocks - before[blocks], blocks + block_words + after[blocks])
        around = rolling.mix(around + (before[blocks] * min_words + after[blocks]).astype(np.uint64))
        index = _Index(stretches[blocks], around, doc[blocks], blocks)

        edges = np.zeros(len(words) + 1, np.int64)
        hit, at, stop = index.find(stretches[whole])
        own = whole[hit]
        while len(own):
            smaller = index.doc[at] < doc[own]
            own, at, stop = own[smaller], at[smaller], stop[smaller]
            other = index.at[at]
            left = _agree(words, own - 1, other - 1, -1, np.minimum(before[own], before[other]))
            inside = _agree(words, own, other, 1, np.full(len(own), block_words))
            right = _agree(words, own + block_words, other + block_words, 1, np.minimum(after[own], after[other]))
            long = (inside == block_words) & (left + block_words + right >= min_words)
            np.add.at(edges, (own - left)[long], 1)
            np.add.at(edges, (own + block_words + right - min_words + 1)[long], -1)
            # The next block of this hash can only add to what is not yet equal as far as a window reaches.
            more = ((left < before[own]) | (right < after[own]) | ~long) & (at + 1 < stop)
            own, at, stop = own[more], at[more] + 1, stop[more]
        window = np.repeat(begin, block.n) + np.arange(block.n.sum()) - np.repeat(np.cumsum(block.n) - block.n, block.n)
        return np.cumsum(edges)[window] > 0

    return later


def remove_repeated_words(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``documents``, with these columns after them in ``cut``.

    - ``kept``: the remaining words, joined by one space
    - ``n_words``, ``n_removed``: words before, and words removed

    Words are runs of characters other than ASCII white space. A null text has
    none. A null id counts as smaller than all others; rows with one id never
    remove words from each other. ``min_words`` is 16 or more.
    """
    if min_words < 16:
        raise ValueError("min_words must be 16 or more")
    unit = Unit(min_words, 8, words=True)
    texts = documents.select(*repeats.doc_key(F.col("doc_id"), _text()), _text().alias("text"))
    spans = repeats.repeated_spans(texts, unit, _finder(min_words), within_document=False)
    return repeats.cut_documents(documents, texts, spans, F.pandas_udf(_cut(min_words), CUT))


def _text():
    return F.coalesce(F.col("text"), F.lit(""))


def _cut(min_words: int):
    def cut(text: pd.Series, spans: pd.Series, copied: pd.Series) -> pd.DataFrame:
        out = []
        for t, s, whole in zip(text, spans, copied, strict=True):
            words = t.encode().split()
            n = len(words)
            if whole and n >= min_words:
                words = []
            elif s is not None:
                words = [w for w, gone in zip(words, repeats.union_mask(s, n).tolist(), strict=True) if not gone]
            out.append((b" ".join(words).decode(), n, n - len(words)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return cut
