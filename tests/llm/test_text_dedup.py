"""Word, line and fingerprint dedup against brute force on made-up texts."""

import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hanok.llm import line_dedup, simhash, substring_dedup


def words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def kept_words(texts, window):
    """Words left when each word of a window seen earlier goes."""
    seen, kept = set(), {}
    for doc_id, text in enumerate(texts, 1):
        own = (text or "").split()
        gone = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return kept


def test_repeated_passages(documents):
    passage, other = words(1, 60), words(2, 25)
    texts = [
        " ".join(words(3, 50) + passage + words(4, 10)),
        " ".join(passage[5:50]),
        " ".join(words(5, 7) + passage[:19]),
        " ".join(other + words(6, 3) + other),
        None,
        "",
        "a " * 3000,
        " ".join(words(7, 30) + passage[20:] + ["\n\t", "é"] + other[2:24]),
        " ".join(words(3, 50) + passage + words(4, 10)),
    ]
    found = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(documents(*texts)).collect()}
    assert found == kept_words(texts, 20)


def test_passages_of_an_empty_table(documents, spark):
    empty = documents("x").limit(0)
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(line, rng, n):
    line = list(line)
    for _ in range(n):
        at = rng.randrange(len(line))
        line[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(line)


def test_edit_distance_of_pairs():
    rng = random.Random(5)
    for limit in (0, 1, 2, 4):
        texts = ["".join(rng.choice("abé") for _ in range(rng.randint(9, 14))) for _ in range(20)]
        texts = np.array(texts + [changed(t, rng, limit) for t in texts], dtype=object)
        texts = np.array([t for t in texts if len(t) > 2 * limit], dtype=object)
        one, two = np.triu_indices(len(texts), 1)
        expected = [edits(texts[i], texts[j]) <= limit for i, j in zip(one, two)]
        assert line_dedup.within_edits(texts, one, two, limit).tolist() == expected


def plain_removed(texts, max_edits=2, chars_per_edit=12):
    """Numbers of removed lines per document, comparing every line with all earlier ones."""
    lines = [(d, i, x.strip(" ")) for d, t in enumerate(texts, 1) for i, x in enumerate((t or "").split("\n")) if t is not None]
    gone = {d: set() for d in range(1, len(texts) + 1)}
    for at, (d, i, line) in enumerate(lines):
        for _, _, other in lines[:at]:
            shorter = min(len(line), len(other))
            limit = min(max_edits, shorter // chars_per_edit)
            if shorter >= chars_per_edit and abs(len(line) - len(other)) <= limit and edits(line, other) <= limit:
                gone[d].add(i)
                break
    return gone


def test_near_lines(documents):
    rng = random.Random(6)
    first = ["".join(rng.choice("abcdef ") for _ in range(rng.randint(10, 45))) + "." for _ in range(30)]
    texts = ["\n".join(first), None, "", "\n\n"]
    texts += ["\n".join(changed(line, rng, n) for line in rng.sample(first, 15)) for n in (0, 1, 1, 2, 2, 3, 3, 4)]
    texts = [t and "\n".join(x for x in t.split("\n") if not 0 < len(x.strip(" ")) < 12) for t in texts]
    gone = plain_removed(texts)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(*texts)).collect()}
    for d, text in enumerate(texts, 1):
        lines = None if text is None else text.split("\n")
        expected = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone[d])
        assert (found[d].text, found[d].n_removed) == (expected, len(gone[d]))
    lengths = [len(t.split("\n")[i].strip(" ")) for t, removed in zip(texts, gone.values()) for i in removed]
    assert sum(n < 24 for n in lengths) > 10 and sum(n >= 24 for n in lengths) > 10


def test_a_large_group_of_near_lines_is_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", 4)
    texts = [f"Posted on day {i:03d} by the author" for i in range(60)] + ["Posted on day x by the author"]
    found = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(documents(*texts)).collect()}
    assert found == {d: len(gone) for d, gone in plain_removed(texts).items()}


def test_very_short_lines(documents):
    long, near = "A passage that several documents share.", "A passage that several documents share!"
    texts = [f"Yes.\n{long}\n\nRead.", f"{near}\nRead.\nYes.", "Read.\n\n\nYes.", "First line\nSecond one"]
    texts += ["Other\nFirst line\n\nSecond one\n"] + [f"Text {i}\nAll rights reserved.\nNo." for i in range(3)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(*texts)).collect()}
    expected = [texts[0], "Yes.", texts[2], texts[3], "Other\n\n", texts[5]] + [f"Text {i}" for i in (1, 2)]
    assert found == dict(enumerate(expected, 1))


def test_lines_of_documents_without_an_id_stay(spark):
    line = "This line stands in every document."
    rows = [(None, line, 7), (1, line, 7), (2, line, 7), (2, line, 8), (None, None, 7)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line int"), keep=["line"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 1, 0, line, 7), (1, 1, 0, line, 7), (2, 1, 1, "", 7), (2, 1, 1, "", 8), (None, 0, 0, None, 7)], key=str
    )


def test_corpus_keeps_one_copy_of_a_line(documents, spark):
    shared = "This line stands in two documents of the collection."
    texts = [f"The first document begins here.\n{shared}", f"{shared}\nAnother text goes on with other words.", shared]
    docs = documents(*texts).withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.text for r in corpus_pipeline.without_boilerplate(spark, docs, "").collect()}
    assert found == {1: texts[0], 2: "Another text goes on with other words."}


def test_fingerprint_bits():
    text = "One two  THREE four\tfive Émile".encode()
    shingles = ["one two three", "two three four", "three four five", "four five Émile"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b") % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)


def test_fingerprint_links(spark):
    rng = random.Random(7)
    prints = [0, -1] + [rng.getrandbits(64) - (1 << 63) for _ in range(20)]
    for base in list(prints):
        for n in (1, 2, 3):
            flipped = base % (1 << 64)
            for bit in rng.sample(range(64), n):
                flipped ^= 1 << bit
            prints.append(flipped - (1 << 64) * (flipped >> 63))
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long"))
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    near = {p: p for p in prints}

    def expected_root(x):
        while near[x] != x:
            x = near[x]
        return x

    for a, b in itertools.combinations(set(prints), 2):
        if ((a ^ b) % (1 << 64)).bit_count() <= 2:
            near[expected_root(a)] = expected_root(b)
    for a, b in links.collect():
        # A link may stand for a chain of near fingerprints within one block.
        assert expected_root(a) == expected_root(b)
        parent[root(a)] = root(b)
    for a, b in itertools.combinations(set(prints), 2):
        if ((a ^ b) % (1 << 64)).bit_count() <= 2:
            assert root(a) == root(b)


def test_near_duplicate_groups(documents):
    text = " ".join(words(8, 300))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(None, text, text.upper(), "", "other words here now")).collect()}
    assert [found[i].component_id for i in range(1, 6)] == [1, 2, 2, 1, 5]
    assert found[1].fingerprint == "0" * 16
