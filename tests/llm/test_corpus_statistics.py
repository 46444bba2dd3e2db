"""Resampling, class model and source audit against plain calculations.  All texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from hanok.llm import class_model, resampling, source_audit

LOWER = {c: c + 32 for c in range(65, 91)}


def made_texts(n, seed=1):
    rng = random.Random(seed)
    words = ["the", "a", "Haus", "été", "x1", "ÉTÉ", "of", "long" * 5, "12", "abcdefgh", "abcdefghi", "서울"]
    words += ["w" * 16, "w" * 17, "q" * 300]
    return [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60))) for _ in range(n)]


ODD_TEXTS = [None, "", "   \n", "...", "one", "A\tB-c\x00d", "Z" * 5000, "same text here", "same text here"]


@pytest.fixture()
def rows(spark):
    """Documents with further columns whose names clash with those the operators use."""

    def made(texts):
        groups = [("en", "a"), ("en", "b"), (None, None), ("de", "a"), ("en", None), ("", "c")]
        data = [(i, t, *groups[i % 5 if t else 5], 0.5, 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, score double, n long")

    return made


def plain_resample(texts, target, percent, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in found]

    own = [features(t) for t in texts]
    s = collections.Counter(b for _, found in own for b in found)
    t = collections.Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for i, (n_words, found) in enumerate(own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, weight + noise, None, n_words])
    chosen = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(chosen[: percent * len(chosen) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_resampling_equals_the_plain_calculation(spark, rows):
    texts, target = made_texts(120) + ODD_TEXTS, made_texts(10, seed=2) + [None]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(rows(texts), benchmark, percent=25, min_words=20)
    assert sorted(map(tuple, found.collect())) == plain_resample(texts, target, 25, 20)


def test_resampling_of_repeated_null_and_missing_rows(spark, rows):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(rows(["x"]).limit(0), target).count() == 0
    data = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)]
    documents = spark.createDataFrame(data, "doc_id long, text string")
    found = resampling.resample(documents, target, percent=100, min_words=3).collect()
    assert len(found) == 4
    assert sorted(r["rank"] for r in found if r["n_features"]) == [1, 2, 3]


def plain_divergence(data, min_docs, top):
    def share(n, total):
        return 1 + 1_000_000_000 * (n + 2) // total

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in data:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    rows = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        of_source = {s: c for (of, s), c in counts.items() if of == lang}
        whole = collections.Counter()
        for c in of_source.values():
            whole.update(c)

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: share(c[t], total) for t in kept}

        p, q = {s: shares(c) for s, c in of_source.items()}, shares(whole)
        for s, c in of_source.items():
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(-gap(p[s][t], q[t]), t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda item: (item[0], item[1].encode()))
                ranked = ranked if part == "pair" else ranked[:top]
                rows += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize("min_docs, top", [(1, 10), (5, 2), (1000, 10)])
def test_divergence_equals_the_plain_calculation(rows, min_docs, top):
    documents = rows(made_texts(80) + ODD_TEXTS)
    data = [(r["text"], r["lang"], r["source"]) for r in documents.collect()]
    found = source_audit.divergence(documents, min_docs, top)
    assert sorted(map(tuple, found.collect())) == plain_divergence(data, min_docs, top)


def test_divergence_of_no_documents(rows):
    assert source_audit.divergence(rows(["x"]).limit(0)).count() == 0


def test_shares_hold_counts_beyond_64_bits_of_billionths(spark):
    big = spark.createDataFrame([(10**12, 3 * 10**12)], "n long, total long")
    assert big.select(source_audit._share(big["n"], big["total"])).first()[0] == 333333334


def test_class_model_counts_and_baseline(rows):
    texts = made_texts(100) + ODD_TEXTS
    model = class_model.fit(rows(texts[:60]), classes=8, rounds=3)
    known = collections.Counter()
    for text in texts[:60]:
        known.update([*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None])
    assert (model.tokens, model.types) == (sum(known.values()), len(known))
    found = {r["doc_id"]: r for r in class_model.score(rows(texts), model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]
        total = model.tokens + 0.1 * (model.types + 1)
        assert found[i]["n_tokens"] == len(tokens)
        assert found[i]["n_known"] == sum(t in known for t in tokens)
        assert math.isclose(found[i]["base_score"], sum(math.log10((known[t] + 0.1) / total) for t in tokens), rel_tol=1e-9)
        assert found[i]["score"] < 0


def test_class_model_chances_of_single_words_add_up_to_one(spark):
    """After a given word, all known words, one unseen word of each class and the text's end share the chance 1."""
    texts = ["red fish swim", "blue fish swim", "red birds fly", "blue birds fly high", "fish", "birds"] * 3 + ["odd ones"]
    model = class_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"), classes=5, rounds=4)
    words = sorted({w for t in texts for w in t.split()})
    ends = ["red", *(f"red {w}" for w in words)]
    documents = spark.createDataFrame(list(enumerate(ends)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in class_model.score(documents, model).collect()}
    k = len(model.follows)
    of = {w: model.classes[u] for w, u in zip(words, model.units.of(class_model.find_terms([w.encode() for w in words], class_model.NOT_SPACE))[1])}
    start = scores[0] - model.follows[of["red"], 0]
    chance = sum(10 ** (scores[i] - start - model.follows[of[w], 0]) for i, w in enumerate(words, 1))
    unseen = sum(10 ** (model.follows[of["red"], c] + model.unseen[c]) for c in range(1, k) if c in of.values())
    empty = sum(10 ** model.follows[of["red"], c] for c in range(1, k) if c not in of.values())
    assert math.isclose(chance + unseen + empty + 10 ** model.follows[of["red"], 0], 1, rel_tol=1e-9)


def test_exchange_finds_words_that_stand_in_the_same_places(spark):
    rng = random.Random(3)
    nouns, verbs = [f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]
    texts = [" ".join(w for _ in range(10) for w in (rng.choice(nouns), rng.choice(verbs))) for _ in range(300)]
    train = spark.createDataFrame([(t,) for t in texts[:250]], "text string")
    model = class_model.fit(train, classes=4, rounds=8)
    held_out = spark.createDataFrame(list(enumerate(texts[250:])), "doc_id long, text string")
    sums = class_model.score(held_out, model).groupBy().sum("score", "base_score", "n_tokens").first()
    per_token = (sums[0] - sums[1]) / sums[2]
    assert per_token > 0.25  # knowing noun or verb is worth log10(2) = 0.30 a word


def test_class_model_of_no_texts(rows):
    documents = rows(["a b", None])
    empty = class_model.fit(documents.limit(0))
    found = class_model.score(documents, empty).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert class_model.score(documents.limit(0), class_model.fit(documents)).count() == 0


def test_radix_order_sorts_stably():
    rng = np.random.default_rng(5)
    high, low = rng.integers(0, 3, 2000).astype(np.uint64) << np.uint64(40), rng.integers(0, 5, 2000).astype(np.uint64)
    order = source_audit.radix_order([high, low])
    assert order.tolist() == sorted(range(2000), key=lambda i: (high[i], low[i], i))
