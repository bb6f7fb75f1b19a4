"""Language identification by a mixture of languages.

Hashed 4-byte grams of labelled texts give each language a distribution. A
document's words are explained by a mixture of languages, whose shares are
estimated by expectation-maximisation. Languages leave the mixture as long as
the likelihood, less a penalty for each language, gains by it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BITS = 16
_WORDLIKE = re.compile(r"[^\W\d_]")
#: ASCII letters and all bytes of other characters keep their value; the rest become a space.
_CLEAN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
#: What a word can count for one language against another, so that a rare word decides nothing alone.
_WORD_SPREAD = 8.0
_STRETCH = 1 << 20


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each 4-byte gram that holds a letter, and where words begin among them."""
    b = _CLEAN[np.frombuffer(b" " + text + b"   ", np.uint8)].astype(np.uint32)
    gram = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    inside = b[1:-2] != 32  # the gram's second byte belongs to the word it is counted for
    first = inside & (b[:-3] == 32)
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    return bucket[inside].astype(np.int64), np.flatnonzero(first[inside])


def has_letter(text: str) -> bool:
    """Whether a text has a letter; characters such as ``½`` or ``①`` are numbers."""
    return any(m[0].isalpha() for m in _WORDLIKE.finditer(text))


def _stretches(text: str) -> Iterator[bytes]:
    for lo in range(0, len(text), _STRETCH):
        yield text[lo : lo + _STRETCH].lower().encode()


@dataclass
class Languages:
    names: list[str]
    log_likelihood: np.ndarray  # (bucket, language)

    def words(self, text: str) -> np.ndarray:
        """Log likelihood of each word in each language."""
        out = []
        for part in _stretches(text):
            bucket, first = _grams(part)
            if len(first):
                out.append(np.add.reduceat(self.log_likelihood[bucket], first, axis=0))
        return np.concatenate(out) if out else np.zeros((0, len(self.names)))

    def mixture(self, text: str | None) -> dict[str, float]:
        """Share of each language in the text, largest first; empty without letters."""
        if text is None or not self.names or not has_letter(text) or not len(words := self.words(text)):
            return {}
        best = words.max(1, keepdims=True)
        words = np.maximum(words - best, -_WORD_SPREAD)
        single = words.sum(0)
        penalty = 2.0 + 0.5 * np.log(len(words))
        own = np.array([int(single.argmax())])
        # No mixture explains the words better than the best language of each word does.
        if -single.max() > penalty:
            own = np.arange(len(self.names))
            shares, fit = _shares(words)
            while len(own) > 1:
                rest = np.delete(np.arange(len(own)), shares.argmin())
                fewer, less = _shares(words[:, own[rest]])
                if less < fit - penalty:
                    break
                own, shares, fit = own[rest], fewer, less
        else:
            shares = np.ones(1)
        order = np.lexsort((own, -shares))
        return {self.names[own[k]]: float(shares[k]) for k in order}


def _shares(words: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximum-likelihood shares of the columns, and the log likelihood."""
    odds = np.exp(words)
    shares = np.full(words.shape[1], 1 / words.shape[1])
    fit = -np.inf
    for _ in range(50):
        joint = odds @ shares
        now = float(np.log(joint).sum())
        if now - fit < 1e-3:
            break
        fit = now
        shares = shares * (odds / joint[:, None]).mean(0)
    return shares, fit


def learn(documents: DataFrame, usable: Column | None = None) -> Languages:
    """Gram frequencies of every language, from all documents with a text and a ``lang``.

    ``usable`` narrows them down. Each language's grams are counted in fixed
    buckets and smoothed, which is all that reaches the driver.
    """
    rows = documents.where("text is not null and lang is not null")
    rows = (rows if usable is None else rows.where(usable)).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                own = counts.setdefault(lang, np.zeros(1 << _BITS, np.int64))
                for part in _stretches(text):
                    own += np.bincount(_grams(part)[0], minlength=1 << _BITS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    counted = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    counts = np.full((1 << _BITS, len(names)), 0.5)
    counts[counted["bucket"], [names.index(x) for x in counted["lang"]] if len(counted) else []] += counted["n"]
    return Languages(names, np.log(counts / counts.sum(0)) if names else counts)


def identify(documents: DataFrame, languages: Languages) -> DataFrame:
    """All rows and columns of ``documents``, with a column ``found`` after them.

    ``found`` has lang_pred (the language with the largest share, ``und`` for a
    text that is null or has no letter), score (its share, 0 for ``und``) and
    languages (the names of all languages in the mixture, largest share first).
    """

    @F.pandas_udf("struct<lang_pred: string, score: double, languages: array<string>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        mixtures = [languages.mixture(t) for t in texts]
        return pd.DataFrame({"lang_pred": [next(iter(m), UNKNOWN) for m in mixtures], "score": [next(iter(m.values()), 0.0) for m in mixtures], "languages": [list(m) for m in mixtures]})

    own = [F.col(f"`{c}`") for c in documents.columns if c != "found"]
    return documents.select(*own, found("text").alias("found"))
