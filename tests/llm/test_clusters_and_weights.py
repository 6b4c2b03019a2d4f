"""Clustering, resampling and toxicity on rows built here, against plain-Python versions or held-out labels."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tidewatch.llm import centroids, importance, toxicity


# Clustering
def _cluster(rows, clusters, size, rounds, seed):
    """Lloyd's rounds in Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    middles = [v for _, v in first]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, m)) for m in middles]
            found.append((i, distances.index(min(distances)), min(distances), v))
        return found

    for _ in range(rounds):
        groups = {}
        for _, k, _, v in assign():
            groups.setdefault(k, []).append(v)
        for k, own in groups.items():
            middles[k] = [sum(column) // len(own) for column in zip(*own)]
    last = assign()
    total = sum(d for _, _, d, _ in last)
    return sorted(
        (i, k, d, sum(e for _, j, e, _ in last if j == k), total, hashlib.sha256(",".join(map(str, middles[k])).encode()).hexdigest())
        for i, k, d, _ in last
    )


@pytest.mark.parametrize("size, clusters", [(64, 16), (8, 3), (4, 500)])
def test_clusters_match_plain_rounds(spark, size, clusters):
    draw = random.Random(size)
    rows = [(i, [draw.choice([-0.3, 0.0, 0.2, 0.21, 1.5]) for _ in range(size)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (301, rows[7][1])]  # copies, also of a whole row
    rows += [(400, None), (401, []), (402, [0.1] * (size + 1)), (403, [None] * size), (404, [math.nan] * size),
             (405, [math.inf] + [0.0] * (size - 1)), (406, [0.1] * (size - 1) + [None])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    stored = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = sorted(tuple(r) for r in centroids.cluster_vectors(table, clusters, size, rounds=3, seed=1).collect())
    assert got == _cluster(stored, clusters, size, 3, 1)


def test_no_usable_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([(1, None), (2, [0.5])], "vec_id long, embedding array<float>")
    for rows in (table, table.where("false")):
        result = centroids.cluster_vectors(rows)
        assert result.collect() == [] and result.columns == [
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_left_out_centroids_are_never_the_nearest():
    draw = np.random.default_rng(3)
    vectors, middles = draw.integers(-3, 4, (3_000, 16)), draw.integers(-3, 4, (40, 16))
    numbers, distances = centroids.nearest(vectors, middles)
    every = ((vectors[:, None] - middles) ** 2).sum(axis=2)
    assert (numbers == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


# Resampling
def _ngrams(text, longest):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _resample(rows, target, percent, longest, buckets, least_words, seed):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    described = [(i, *_ngrams(text, longest)) for i, text in rows]
    corpus = Counter(bucket(f) for _, _, own in described for f in own)
    wanted = Counter(bucket(f) for text in target for f in _ngrams(text, longest)[1])
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)]
    scored = []
    for i, words, own in described:
        weight = sum(gains[bucket(f)] for f in own) // len(own) if own else 0
        share = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((i, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    eligible = sorted((r for r in scored if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(eligible[:len(eligible) * percent // 100], 1)}
    return sorted((i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in scored)


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_match_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "PART_BYTES", 50)  # so that these texts are handled in several parts
    draw = random.Random(longest)
    words = ["Tide", "TIDE", "watch", "über", "ÜBER", "x1", "7", "日本語", "it's", "a_b", "end.", "\x85next"]
    rows = [(i, draw.choice([" ", "\n", "--"]).join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "!!!"), (203, "w" * 500), (204, rows[5][1]), (205, "a " * 2_000)]
    target = ["tide watch tide", None, "", "it's über"]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(documents, wanted, percent=30, longest=longest, buckets=97, least_words=4, seed=5)
    assert sorted(tuple(r) for r in got.collect()) == _resample(rows, target, 30, longest, 97, 4, 5)
    assert importance.resample(documents.where("false"), wanted).collect() == []
    assert importance.resample(documents, wanted.where("false")).count() == len(rows)


# Toxicity
INSULTS = ["zorkface", "zorkhead", "blarg", "snivelgit", "grubber"]  # made up for the test


def _text(draw, toxic):
    plain = ["harbour", "tide", "boats", "you", "river", "lamp", "stone", "evening", "walks", "market"]
    words = draw.choices(plain, k=draw.randint(20, 80))
    for _ in range(len(words) // 10 if toxic else 0):
        words[draw.randrange(len(words))] = draw.choice(INSULTS)
    return " ".join(words)


def test_held_out_toxic_texts_are_told_from_clean_ones(spark):
    draw = random.Random(11)
    rows = [(i, int(i % 5 == 0)) for i in range(1_000)]
    documents = spark.createDataFrame(
        [(i, _text(draw, toxic), "en") for i, toxic in rows] + [(5_000, None, None), (5_001, "", None), (5_002, "harbour tide " * 100_000, None)],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame([*rows, (5_000, 1), (5_001, None), (9_999, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(documents, labels).collect()}
    assert len(found) == 1_003 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    judged = [(found[i]["predicted"], toxic) for i, toxic in rows if found[i]["held_out"]]
    assert sum(p == t for p, t in judged) >= 0.97 * len(judged)
    assert found[5_000]["predicted"] == found[5_001]["predicted"] == found[5_002]["predicted"] == 0


def test_labels_of_one_kind_decide_alone(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(i, 0) for i in range(20)], 0.0), ([(i, 1) for i in range(20)], 1.0)):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert {r["score"] for r in toxicity.document_toxicity(documents, table).collect()} == {score}
    assert toxicity.document_toxicity(documents.where("false"), table).collect() == []


def test_text_features_over_parts(monkeypatch):
    text = "YOU absolute Zorkface! st0p this nooow, blarg. " * 30
    weights = {"zorkface": 4.0, "blarg": 2.0}
    whole = toxicity.text_features(text, toxicity.Weights(weights))
    monkeypatch.setattr(toxicity, "PART_CHARACTERS", 47)
    near = toxicity.FEATURES.index("near_second_person")  # not seen across the border of two parts
    parts = toxicity.text_features(text, toxicity.Weights(weights))
    assert parts[:near] + parts[near + 1:] == pytest.approx(whole[:near] + whole[near + 1:]) and 0 < parts[near] <= whole[near]
    named = dict(zip(toxicity.FEATURES, whole))
    assert named["strong"] == pytest.approx(1 / 8) and named["telling"] == pytest.approx(2 / 8)  # "st0p" counts as two words
    assert named["disguised"] == pytest.approx(2 / 8)
    assert toxicity.text_features("", toxicity.Weights(weights)) == [0.0] * len(toxicity.FEATURES)
