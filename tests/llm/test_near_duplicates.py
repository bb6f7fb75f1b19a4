"""Groups of near fingerprints against a comparison of all pairs."""

import random

import numpy as np
import pytest

from shopstream.llm import simhash_dedup


def made_up_fingerprints(seed, bits):
    """Clusters around common values, chains of small steps, and values far from all others."""
    rng = random.Random(seed)
    flip = lambda x, n: x ^ sum(1 << k for k in rng.sample(range(bits), n))
    points = {0, (1 << 64) - 1} | {rng.getrandbits(64) for _ in range(300)}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(60):
            points.add(at := flip(at, rng.randint(1, 5)))
    centre = rng.getrandbits(64)
    return sorted(points | {flip(centre, rng.randint(0, 12)) for _ in range(700)})


def groups_of(points, links):
    """Smallest point of each point's group."""
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {p: find(p) for p in points}


def brute_force(points, max_bits):
    values = np.array(points, np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= max_bits)
    return groups_of(points, [(points[i], points[j]) for i, j in near.tolist() if i < j])


@pytest.mark.parametrize("max_bits", [0, 3, 6])
@pytest.mark.parametrize("bucket, deals, leaf", [(50_000, 3, 256), (50_000, 3, 8), (100, 2, 16), (40, 0, 16)])
def test_links_match_brute_force(spark, monkeypatch, max_bits, bucket, deals, leaf):
    """Whole buckets, trees with many leaves, buckets dealt again, and buckets shared by tasks."""
    for name, value in (("BUCKET", bucket), ("DEALS", deals), ("LEAF", leaf)):
        monkeypatch.setattr(simhash_dedup, name, value)
    points = made_up_fingerprints(max_bits, 24)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(signed, "fp long"), max_bits).collect()
    assert groups_of(points, [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]) == brute_force(points, max_bits)


def test_large_trees_match_brute_force():
    points = made_up_fingerprints(9, 20)
    root = simhash_dedup.link_all(np.array(points, np.uint64), 3)
    assert {p: points[r] for p, r in zip(points, root.tolist(), strict=True)} == brute_force(points, 3)


def test_no_fingerprints(spark):
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
