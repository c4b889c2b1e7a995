"""Spelling forms, version fingerprints and resampling against plain versions, over small made-up texts with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from steeped.llm import fingerprints, resampling, spelling

ODD = [None, "", " \n\n", "é", "x" * 3000, "ÀÿX aaaaaaaaaa aaaaaaaaaab", "A1b A1B\0c_d"]


def prose(rng: random.Random, n: int, words: list[str]) -> str:
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def words():
    """A made-up vocabulary with many near words, among them doubled letters and repeated pairs."""
    rng = random.Random(1)
    found = {"aaaaaa", "aaaaaaa", "abababab", "bababab", "abcabc", "abcab", "éàéàéà", "éàéàé", "quartz", "quarts"}
    while len(found) < 500:
        word = rng.choice(sorted(found)) if rng.random() < 0.5 else "".join(rng.choices("abcé", k=rng.randint(4, 9)))
        at = rng.randrange(len(word) + 1)
        word = word[:at] + rng.choice(["", *"abz"]) + word[at + rng.randint(0, 1) :]
        if len(word) >= 4:
            found.add(word)
    return {word: rng.choice([1, 2, 9, 50, 50, 400]) for word in sorted(found)}


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_near_words_and_forms_equal_a_comparison_of_all_pairs(spark, words):
    rows = spark.createDataFrame([*words.items(), ("quartz", 1), (None, 3)], "word string, n bigint")
    found = {row.word: row for row in spelling.spelling_forms(rows).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        row = found[word]
        assert (row.form, row.n, row.n_near, row.form_n) == (forms[word], n, len(near), words.get(forms[word]))
    for word, row in found.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word
    assert spelling.spelling_forms(rows.where("n < 0")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_forms(spark.createDataFrame([("abc", 1)], "word string, n bigint"))


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, "Éclair éclair ÉCLAIR naïve-naïve", *["naïve"] * 9]
    docs = spark.createDataFrame([(text, 1, 2) for text in texts], "text string, n int, word int")
    lower = lambda word: "".join(c.lower() if c < "a" else c for c in word)
    want = Counter(lower(word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = {row.word: row.n for row in spelling.count_words(docs, 5, 2).collect()}
    assert found == {word: n for word, n in want.items() if len(word) >= 5 and n >= 2}
    assert spelling.count_words(docs.where("n = 0")).count() == 0


def test_differences_between_versions_are_recovered(spark):
    rng = random.Random(2)
    lines = lambda n: [f"{rng.getrandbits(60):x}" for _ in range(n)]
    rows = [(text, other) for text in ODD for other in ODD[:5]]
    for n in [1, 2, 5, 10, 40, 200, 3000] * 5:
        before = lines(n)
        after = [line for line in before if rng.random() > rng.choice([0, 0.1, 0.9])] + lines(rng.choice([0, 3, 60]))
        rows.append(("\n".join(before), "\n".join(after)))
    texts = spark.createDataFrame(rows, "before string, after string").repartition(4)
    digests = texts.select("*", *(fingerprints.paragraphs(F.col(c)).alias(f"_{c}") for c in texts.columns))
    both = F.col("_before"), F.col("_after")
    prints = (fingerprints.fingerprint(c) for c in both)
    for row in digests.select("*", fingerprints.differences(*both), fingerprints.likeness(*both), *prints).collect():
        before, after, a, b, differing, likeness, first, second = row
        parts = [{line[i : i + 128] for line in (t or "").split("\n") for i in range(0, len(line), 128)} for t in (before, after)]
        assert (len(a), len(b)) == tuple(map(len, parts))
        assert sorted(differing) == sorted({*a} ^ {*b}) and len(differing) == len(parts[0] ^ parts[1])
        union = parts[0] | parts[1]
        assert math.isclose(likeness, len(parts[0] & parts[1]) / len(union) if union else 1)
        assert (first == second) == (parts[0] == parts[1])


def brute_resample(docs, target, percent, width, buckets=10_000, min_words=20):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = {doc_id: features(text) for doc_id, text in docs.items()}
    s = Counter(bucket for _, found in own.values() for bucket in found)
    t = Counter(bucket for text in target for bucket in features(text)[1])
    size = lambda counts: counts.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * size(s) / ((s[b] + 1) * size(t))))
    rows = {}
    for doc_id, (n, found) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((d for d in own if own[d][0] >= min_words), key=lambda d: (-rows[d][2], d is None, d))
    for rank, doc_id in enumerate(able[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("percent, width", [(10, 1), (55, 2), (100, 1), (0, 1)])
def test_resampling_equals_a_full_sort(spark, words, percent, width):
    rng, known = random.Random(3), [*words]
    texts = [*ODD, *(prose(rng, rng.randint(5, 60), known[: rng.choice([50, 500])]) for _ in range(600))]
    docs = {**dict(enumerate(texts)), None: prose(rng, 30, known)}
    target = [prose(rng, 40, known[:50]) for _ in range(10)] + [None]
    rows = spark.createDataFrame([(*row, 1, 2) for row in docs.items()], "doc_id bigint, text string, score int, rank int")
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent, width=width)
    got = {row.doc_id: [row.n_features, row.weight, row.score, row.rank] for row in found.collect()}
    assert got == brute_resample(docs, target, percent, width)
    assert resampling.resample(rows.where("rank = 0"), rows.select("text"), percent).count() == 0


def test_a_bracket_that_misses_is_widened(spark):
    # Repeated rows and ties: five different scores in all.
    rows = spark.range(5000).select((F.col("id") % 50).alias("doc_id"), (F.col("id") % 5).alias("score"))
    for wanted in (1, 999, 1000, 1001, 5000):
        low, high, above = resampling.cutoff_bracket(rows, wanted, 5000, accuracy=2)
        assert above == rows.where(F.col("score") > high).count() < wanted <= rows.where(F.col("score") >= low).count()
    ranks = resampling.rank_highest(rows, F.lit(True), 30).where("rank is not null")
    assert sorted(row.rank for row in ranks.collect()) == list(range(1, 1501))
    assert ranks.where("score < 3").count() == 0
