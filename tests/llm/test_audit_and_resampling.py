"""Source divergence, min-hash near copies and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollwise.llm import divergence, minhash, resample

SCHEMA = "doc_id long, text string, lang string, source string, words int, part string, none string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_audit(rows, min_docs, top):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        uses[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= min_docs]
        total = Counter()
        for (own, _), words in uses.items():
            total.update(words if own == lang else {})

        def shares(words):
            size = sum(words[w] for w in kept)
            return {w: 1 + 10**9 * (words[w] + 5) // (size + 5 * len(kept)) for w in kept}

        usual, per = shares(total), {s: shares(w) for (own, s), w in uses.items() if own == lang}
        for source, own in per.items():
            pairs = [(sum(abs(own[w] - theirs[w]) for w in kept), other) for other, theirs in per.items() if other != source]
            terms = [(own[w] - usual[w], w) for w in kept if uses[lang, source][w] and own[w] > usual[w]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("min_docs", [1, 4, 1000])
def test_source_audit_equals_direct_sums(spark, min_docs):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "eps", "zeta9x", "日本", "éÉ", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(i, " ".join(rng.choices(words[i % 3:], k=rng.randint(0, 40))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "d", "É", "", None]), i, "x", "y") for i in range(120)]
    rows += [(200, None, "en", "silent", 1, "", ""), (201, "...", "xx", None, 1, "", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = divergence.audit_sources(docs, min_docs=min_docs, top_words=5).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected_audit(rows, min_docs, 5)


def test_source_audit_of_an_empty_table(empty):
    assert divergence.audit_sources(empty).count() == 0


def word_grams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


@pytest.mark.parametrize("part_grams", [1500, 1_000_000])
def test_near_duplicates_equal_all_pairs(spark, docs, empty, texts, part_grams):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(500)]
    base = rng.choices(words, k=120)
    variants = []
    for i in range(60):  # chains of small changes around one text, many of them near the limit
        text = list(base)
        for _ in range(rng.randint(0, 7)):
            text[rng.randrange(120)] = rng.choice(words)
        variants.append((1000 + i, " ".join(text)))
    small = [(2000 + i, " ".join(words[:n])) for i, n in enumerate([1, 2, 3, 4, 7, 8, 9, 10, 11, 12])]
    rows = texts + variants + small
    sets = {i: word_grams(t) for i, t in rows}
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = docs.select("doc_id", "text").union(spark.createDataFrame(variants + small, "doc_id long, text string"))
    found = minhash.near_duplicates(table, 4, 80, part_grams=part_grams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert minhash.near_duplicates(empty).count() == 0


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    for size in (8, 60, 3000):
        agree = []
        for _ in range(60):
            pool = rng.integers(0, 1 << 64, size * 5, np.uint64)
            a, b = np.sort(pool[:size * 4]), np.sort(pool[size:])
            agree.append(np.mean(minhash.signature(a, 288) == minhash.signature(b, 288)))
        assert abs(np.mean(agree) - 0.6) < 0.06


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("dictionary_words", [0, 6, 50_000])
def test_resampling_equals_direct_scores(spark, docs, texts, dictionary_words):
    target = ["One two three", None, "ab AB ab", "日本語 it's é", texts[3][1][:200]]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    corpus, wanted = Counter(), Counter()
    every = [*texts, (777, "long " + "x" * 70_000 + " word " * 30)]
    for _, text in every:
        corpus.update(map(bucket, features(text)))
    for text in target:
        wanted.update(map(bucket, features(text)))
    size, other = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in every:
        own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * other))) for b in map(bucket, own)]
        weight = sum(gains) // len(own) if own else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    ranked = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    drawn = ranked[:50 * len(ranked) // 100]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(every[-1:], "doc_id long, text string"))
    found = resample.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=50,
                              dictionary_words=dictionary_words).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(rows)
    assert sorted((r.rank, r.doc_id) for r in found if r.rank) == [(i + 1, r[0]) for i, r in enumerate(drawn)]


def test_resampling_of_empty_tables(empty, docs):
    assert resample.resample(empty, docs).count() == 0
    assert resample.resample(docs, empty).count() == docs.count()
