"""Repeat removal against brute-force versions, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import repeats, substring_dedup, suffix_dedup
from shopstream.llm.repeats import Block


def brute_bytes(rows, size):
    """Kept bytes of each (doc_id, text), earlier places first."""
    seen, out = set(), []
    for _, text in sorted(rows, key=lambda r: r[0]):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            w = data[i : i + size]
            if w in seen:
                gone[i : i + size] = True
            seen.add(w)
        out.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
    return out


def brute_words(rows, size):
    seen, out = set(), []
    for _, text in sorted(rows, key=lambda r: r[0]):
        words = text.encode().split()
        own = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {j for i, w in enumerate(own) if w in seen for j in range(i, i + size)}
        seen.update(own)
        out.append(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_texts(seed, count=60):
    """Invented texts that share passages, repeat themselves, and include odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(rng.randint(20, 90)) for _ in range(5)]
    texts = ["", " \n\t", "a", "x" * 700, "ab " * 300, "na\0me " * 60, "Wher. " * 20, "to " * 36 + prose(9), "heitst " * 19]
    while len(texts) < count:
        parts = [prose(rng.randint(0, 60)) for _ in range(rng.randint(1, 3))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(shared)[rng.randint(0, 30) :])
        if rng.random() < 0.2:
            parts.append(parts[0])
        texts.append(" ".join(parts))
    texts += texts[8:12]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"mississippi", b"aaaaaaa", b"abababab", bytes(range(256)) * 2])
def test_suffix_array_orders_all_suffixes(text):
    got = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8).astype(np.int64) + 1, len(text) + 1)
    assert got.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_on_random_texts():
    rng = random.Random(3)
    for _ in range(60):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 300))) * rng.randint(1, 2)
        got = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8).astype(np.int64) + 1, len(text) + 1)
        assert got.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("block_bytes", [None, 2000])
def test_bytes_match_brute_force(spark, monkeypatch, seed, block_bytes):
    """Small blocks split the common passages over several groups."""
    if block_bytes:
        monkeypatch.setattr("shopstream.llm.repeats.BLOCK_BYTES", block_bytes)
    rows = made_up_texts(seed)
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 100)
    got = {r.doc_id: r.cut for r in got.collect()}
    want = brute_bytes(rows, 100)
    assert [bytes(got[i].kept) for i, _ in rows] == want
    assert all(got[i].n_bytes - got[i].n_removed == len(w) for (i, _), w in zip(rows, want, strict=True))


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("block_bytes", [None, 2000])
def test_words_match_brute_force(spark, monkeypatch, seed, block_bytes):
    if block_bytes:
        monkeypatch.setattr("shopstream.llm.repeats.BLOCK_BYTES", block_bytes)
    rows = made_up_texts(seed)
    got = substring_dedup.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 50)
    got = {r.doc_id: r.cut.kept for r in got.collect()}
    assert [got[i] for i, _ in rows] == brute_words(rows, 50)


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_bytes, substring_dedup.remove_repeated_words])
def test_odd_rows(spark, remove):
    """Null ids and texts, repeated rows and ids, clashing column names, no rows."""
    passage = " ".join(hashlib.md5(str(i).encode()).hexdigest()[:5] for i in range(60))
    rows = [(None, passage, 1), (3, passage, 2), (3, passage, 2), (3, None, 4), (5, "short", 5), (None, None, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = remove(df)
    assert got.columns == ["doc_id", "text", "start", "cut"]
    kept = {r.start: r.cut.kept for r in got.collect()}
    assert got.count() == 6
    assert {k: v if isinstance(v, str) else bytes(v).decode() for k, v in kept.items()} == {1: passage, 2: "", 4: "", 5: "short", 6: ""}
    assert remove(df.limit(0)).count() == 0


def test_removed_runs_are_counted(spark):
    """Two passages of an earlier text, with new words around them and at the end."""
    one, two = ("".join(hashlib.md5(f"{k}{i}".encode()).hexdigest() for i in range(4)) for k in "ab")
    rows = [(1, f"{one} - {two}"), (2, f"{one} é new {two}"), (3, f"start {two}! {one} end")]
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (bytes(r.cut.kept).decode(), r.cut.n_removed, r.cut.n_spans) for r in got.collect()}
    # The spaces after the first passage and before the second are repeats too.
    assert got == {1: (rows[0][1], 0, 0), 2: ("é new", 258, 2), 3: ("start! end", 258, 2)}


@pytest.mark.parametrize("size", [16, 17, 50])
def test_blocks_with_many_surroundings(spark, size):
    """One phrase stands in many texts, and later texts repeat more or less of what is around it."""
    rng = random.Random(size)
    phrase = [f"p{k}" for k in range(size - 3)]
    around = [[f"{side}{rng.randint(0, 2)}" for _ in range(6)] for side in "ab" for _ in range(12)]
    rows = []
    for i in range(150):
        text = [f"x{i}_{k}" for k in range(rng.randint(0, 40))] + rng.choice(around[:12])[rng.randint(0, 5) :] + phrase + rng.choice(around[12:])
        rows.append((i, " ".join(text + [f"y{i}"])))
    got = {r.doc_id: r.cut.kept for r in substring_dedup.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()}
    assert [got[i] for i, _ in rows] == brute_words(rows, size)


def test_rows_with_one_id_do_not_cut_each_other(spark):
    passage = " ".join(hashlib.md5(str(i).encode()).hexdigest()[:5] for i in range(60))
    rows = [(3, f"{passage} one"), (3, f"{passage} two"), (4, f"{passage} three")]
    got = substring_dedup.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.cut.kept for r in got) == [f"{passage} one", f"{passage} two", "three"]


def test_nothing_is_found_without_reference_blocks(monkeypatch):
    words = [f"w{k}" for k in range(60)]
    block = Block([" ".join(words).encode()] * 2, np.array([0, 1]), np.zeros(2, np.int64), np.array([11, 11]))
    find = substring_dedup._finder(50)
    assert find(block).tolist() == [False] * 11 + [True] * 11
    monkeypatch.setattr(substring_dedup._Index, "find", lambda self, hashes: (np.empty(0, np.int64),) * 3)
    assert not find(block).any()


def test_frequent_anchors_are_dealt_over_tasks(spark, monkeypatch):
    """With one frequent anchor, and the others as they are, every run of a repeated anchor gets its times once."""
    monkeypatch.setattr("shopstream.llm.repeats._FREQUENT", 1)
    runs = spark.createDataFrame([(a, doc, 0, doc * 7, 3) for a, n in ((5, 900), (6, 3), (7, 1)) for doc in range(n)], "anchor long, doc long, copy long, start int, n short")
    repeated = spark.createDataFrame([(5, 900), (6, 3)], "anchor long, times long")
    got = repeats.with_times(runs, repeated)
    assert sorted(got.columns) == ["anchor", "copy", "doc", "n", "start", "times"]
    assert sorted((r.anchor, r.doc, r.times) for r in got.collect()) == [(5, doc, 900) for doc in range(900)] + [(6, doc, 3) for doc in range(3)]


def test_texts_without_ids_get_the_longer_hash(spark):
    texts = spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    assert texts.select(F.hash("text")).distinct().count() < 200_000
    keys = texts.select(*repeats.doc_key(F.lit(None).cast("long"), F.col("text")))
    assert keys.distinct().count() == 200_000
