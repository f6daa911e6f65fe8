"""Importance resampling against a plain count over all words, and the slot table against a dictionary."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tablescope.llm import importance
from tablescope.llm.common import read

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_brute_force(docs, target, percent=10, least=20, seed=2024):
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    words = [(i, WORD.findall(lower(t))) for i, t in docs]
    own, wanted = Counter(bucket(w) for _, ws in words for w in ws), Counter(bucket(w) for t in target for w in WORD.findall(lower(t)))
    s, t = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in own}
    rows = []
    for i, ws in words:
        weight = sum(gain[bucket(w)] for w in ws) // len(ws) if ws else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(ws), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = {id(r): k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((*r, drawn.get(id(r))) for r in rows)


def test_table_matches_brute_force(spark, small):
    docs = [tuple(r) for r in read(spark, small, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in read(spark, small, "benchmark").select("text").collect()]
    got = importance.benchmark_like_documents(spark, small)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == by_brute_force(docs, target)


def test_odd_documents(spark):
    rnd = random.Random(3)
    text = lambda: " ".join(rnd.choice("Été 12a b_c d-e 漢字 \U0001f600 x".split()) for _ in range(rnd.choice([5, 19, 20, 300])))
    rows = [(k, text()) for k in range(200)] + [(None, None), (None, "a " * 30), (500, ""), (501, "- _ !"), (7, "long " * 40_000)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, weight string, rank int")
    target = ["12a x x 漢字", None]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    assert Counter(map(tuple, importance.resample(frame, texts).collect())) == by_brute_force(rows, target)
    assert importance.resample(frame.limit(0), texts).count() == 0
    assert importance.resample(frame, texts.limit(0)).count() == len(rows)


def test_slot_table_interns_each_string_once():
    rnd = random.Random(4)
    grams = ["".join(rnd.choice("ab") for _ in range(rnd.randint(0, 9))).encode() for _ in range(5000)]
    table = importance.SlotTable(grams, 97)
    counts = Counter(grams)
    assert len({table.slot[k] for k in range(len(grams))}) == len(counts)
    assert all(table.count[table.slot[k]] == counts[g] and table.bucket[table.slot[k]] == zlib.crc32(g) % 97 for k, g in enumerate(grams))
    assert importance.SlotTable([], 7).count.sum() == 0


def test_longer_runs_of_words():
    grams, runs, words = importance.word_grams(["A b c", None, "d"], 2)
    assert grams == [b"a", b"b", b"c", b"a b", b"b c", b"d"]
    assert np.array_equal(runs, [5, 0, 1]) and np.array_equal(words, [3, 0, 1])
