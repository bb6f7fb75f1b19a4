"""Packing of tokenised documents into training sequences.

Vector bin packing: a sequence has limits on tokens, on segments (pieces of
documents) and on loss-bearing tokens. Of a pool of waiting pieces, the one
whose demand has the largest dot product with what the sequence has left goes
in next. When no piece fits whole, the largest one is cut, so sequences are
full. Each input partition packs its own documents without a shuffle; the rest
that it ends with is cut at powers of two, which need no padding.

The tokenizer ignores case and splits at white space and between letters and
marks before anything else, so a document's ids are those of its words in a row.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Id after each document.
END = 1
_POOL = 512
_WORDS_KEPT = 200_000
_MARKS = b".,;:!?#$%&*|"


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class _Remembered(dict):
    """Holds what ``make`` gave for each key that was asked for."""

    def __init__(self, make: Callable[[bytes], bytes]):
        self._make = make

    def __missing__(self, key: bytes) -> bytes:
        made = self[key] = self._make(key)
        return made


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    Words that were met lately are kept. A new word is looked up without its case
    and the marks at its end, which the tokenizer splits off.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known = _Remembered(self._word)
        self._parts = _Remembered(self._part)
        # How the model reads each Latin letter. Letters whose small form is one letter don't change their neighbours.
        latin = [c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1]
        as_read = lambda c: self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(c))[0][0]
        self._letters = {ord(c): as_read(c) for c in latin}
        self._latin = re.compile(f"[{''.join(latin)}]+").fullmatch

    def of(self, text: str) -> bytes:
        for kept in (self._known, self._parts):
            if len(kept) > _WORDS_KEPT:
                for key in list(islice(kept, len(kept) // 2)):
                    del kept[key]
        return b"".join(map(self._known.__getitem__, text.encode().split()))  # ASCII white space

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        # As the tokenizer writes them, some letters end in an accent of its own, which stays with the marks.
        if not (stem.isalpha() or self._latin(text := stem.decode()) or normalize("NFC", text).lower().isalpha()):
            return self._parts[word]
        ids = self._parts[stem.lower()]
        return ids if len(stem) == len(word) else ids + self._parts[word[len(stem) :]]

    def _part(self, part: bytes) -> bytes:
        text = part.decode()
        if part.isalpha():
            return pack_ids([t.id for t in self._model.tokenize(text)])
        if self._latin(text):
            return pack_ids([t.id for t in self._model.tokenize(text.translate(self._letters))])
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Packer:
    """Fills one sequence after another from a pool of pieces."""

    def __init__(self, limits: Limits, first: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = first
        self.pieces: list[tuple] = []  # doc_id, start, ids, loss-bearing, doc_tokens
        self.needs = np.zeros((0, 3))
        self.out: list[tuple] = []

    def add(self, pieces: list[tuple]) -> None:
        if not pieces:
            return
        self.pieces += pieces
        self.needs = np.concatenate((self.needs, [self._need(p) for p in pieces]))

    @staticmethod
    def _need(piece: tuple) -> tuple[int, int, int]:
        n = len(piece[2]) // 4
        return n, 1, n if piece[3] else 0

    def fill(self, tokens: int | None = None) -> None:
        left = self.limits.copy()
        left[0] = tokens or left[0]
        offset = 0
        while len(self.pieces) and (left[:2] > 0).all():
            score = (self.needs / self.limits) @ (left / self.limits)
            score[(self.needs > left).any(1)] = -1
            if score[k := int(score.argmax())] < 0:
                rooms = np.where(self.needs[:, 2] > 0, min(left[0], left[2]), left[0])
                k = int(np.minimum(self.needs[:, 0], rooms).argmax())
                if (room := int(rooms[k])) <= 0:
                    break
                doc, start, ids, loss, total = self.pieces[k]
                self.pieces[k] = (doc, start + room, ids[4 * room :], loss, total)
                piece = (doc, start, ids[: 4 * room], loss, total)
                self.needs[k] = self._need(self.pieces[k])
            else:
                piece = self.pieces[k]
                self.pieces[k] = self.pieces[-1]
                self.needs[k] = self.needs[-1]
                self.pieces.pop()
                self.needs = self.needs[:-1]
            doc, start, ids, _, total = piece
            self.out.append((doc, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
            left -= self._need(piece)
        self.sequence += 1

    def waiting(self) -> int:
        return int(self.needs[:, 0].sum())


def pack(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), loss: str | None = None) -> DataFrame:
    """Pieces of all documents and their places in sequences.

    doc_id, start (the document's ids before the piece), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id,
    offset (in the sequence, without gaps from 0). Sequences are to be padded to
    ``limits.tokens`` except where their length is a power of two.

    ``tokenizer`` is a tokenizer file that all executors can read, of the kind
    described above. ``loss`` names a boolean column that says
    whether a document's tokens bear loss; by default all do. A null text counts
    as empty and has the end id only. Rows may repeat; each is packed.
    """
    columns = ["doc_id", F.coalesce("text", F.lit("")).alias("text"), (F.coalesce(F.col(loss), F.lit(False)) if loss else F.lit(True)).alias("loss")]
    whole = limits.tokens if limits.loss_tokens >= limits.tokens else 0

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer)
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        end = pack_ids([END])
        waiting: list[tuple] = []
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def result() -> pd.DataFrame:
            made = pd.DataFrame(packer.out, columns=names)
            packer.out = []
            made["doc_id"] = made["doc_id"].astype("Int64")
            return made

        for batch in batches:
            for doc, text, bears in zip(batch["doc_id"], batch["text"], batch["loss"], strict=True):
                doc, ids, start = None if pd.isna(doc) else int(doc), words.of(text) + end, 0
                total = len(ids) // 4
                while whole and total - start >= whole:
                    packer.out.append((doc, start, whole, ids[4 * start : 4 * (start + whole)], total, packer.sequence, 0))
                    packer.sequence += 1
                    start += whole
                if start < total:
                    waiting.append((doc, start, ids[4 * start :], bears, total))
                if len(waiting) >= _POOL:
                    packer.add(waiting)
                    waiting = []
                    while len(packer.pieces) > _POOL:
                        packer.fill()
                if len(packer.out) >= 4000:
                    yield result()
        packer.add(waiting)
        while left := packer.waiting():
            packer.fill(None if left >= limits.tokens else 1 << (left.bit_length() - 1))
        if packer.out:
            yield result()

    return documents.select(*columns).mapInPandas(rows, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
