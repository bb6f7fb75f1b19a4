"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from shopstream.llm import collocations

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, min_count, percent, top):
    times, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            times.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= min_count}
    inside = {(lang, words[i:j]) for (lang, words), b in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and 100 * b >= percent * found[lang, words[i:j]]}
    out = []
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            parts = [(times[lang, words[:k]], times[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            out.append((lang, -score, -a, " ".join(words).encode(), *parts[k]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return rows


def texts():
    """Few words, so that phrases repeat, with marks, tabs, capitals and letters beyond ASCII."""
    rng = random.Random(3)
    words = ["the", "The", "été", "Été", "x/y", "a\x00b", "ox", "cart", " ", "z"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 90))), rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    return [*rows, *rows[:40], (None, "en"), ("", None), ("...", "xx"), ("one two", None)]


@pytest.mark.parametrize(("percent", "top", "stretch"), [(100, 2000, 8 << 20), (60, 5, 500)])
def test_phrases_match_plain_counts(spark, monkeypatch, percent, top, stretch):
    monkeypatch.setattr(collocations, "STRETCH", stretch)
    df = spark.createDataFrame([(t, lang, "other") for t, lang in texts()], "text string, lang string, phrase string").repartition(3)
    got = collocations.mine_collocations(df, 12, percent, top).collect()
    assert sorted(map(tuple, got)) == plain(texts(), 12, percent, top)


def test_long_texts_are_counted_in_parts():
    text = b"a b c. " * 100 + b"d " * 300
    words = list(collocations._parts(text))
    assert b"".join(words) == text
    whole = collocations.Words(["en"], [text])
    assert len(whole.starts) == 600 and int(whole.joined.sum()) == 600 - 101


def test_no_words(spark):
    for rows in ([], [(None, None)], [("", "en")]):
        assert collocations.mine_collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
