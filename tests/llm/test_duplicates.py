"""Exact and near duplicates, against brute force over small rows."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import xxhash

from callgauge.llm.components import connected_components
from callgauge.llm.exact_dedup import CuckooIndex, exact_duplicates
from callgauge.llm.near_dedup import fingerprints, first_of_each, linked_fingerprints, simhash_duplicates
from callgauge.session import shared_dir


def digest(text):
    return hashlib.sha256(text.encode()).digest()


def test_index_inserts_deletes_and_grows():
    index = CuckooIndex(buckets=2)
    texts = [f"text {k}" for k in range(3000)]
    for k, text in enumerate(texts):
        index.insert(digest(text), text, k)
    assert index.buckets > 2 and all(index.find(digest(t), t) == [t, k] for k, t in enumerate(texts))
    for text in texts[::2]:
        assert index.delete(digest(text), text)
        assert not index.delete(digest(text), text)
    assert [index.find(digest(t), t) is None for t in texts] == [k % 2 == 0 for k in range(3000)]


def test_index_compares_texts_of_equal_digests():
    index = CuckooIndex()
    same = digest("one")
    index.insert(same, "one", 1)
    assert index.find(same, "two") is None
    index.insert(same, "two", 2)
    assert index.delete(same, "one") and index.find(same, "two") == ["two", 2]


def test_exact_duplicates_keep_the_largest_id(make_docs):
    rows = [(1, "a"), (5, "a"), (3, "a"), (2, None), (4, ""), (6, "b"), (6, "b"), (None, "c"), (None, "a")]
    got = exact_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows)
    kept = sorted((r.keep_id is None, r.keep_id, r.group_size) for r in got if r.kept)
    assert kept == [(False, 4, 2), (False, 5, 4), (False, 6, 2), (True, None, 1)]
    assert exact_duplicates(make_docs([])).collect() == []


def test_fingerprint_follows_its_definition():
    words = "The quick brown fox jumps".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).lower().encode(), 42) for k in range(2)]
    want = hashes[0] & hashes[1]  # over half of two is both
    got = fingerprints(pa.array(["The quick\n brown fox  jumps", None, " \t"]), 4).astype("uint64").tolist()
    assert got == [want, 0, 0]


def test_near_duplicates_equal_brute_force(make_docs):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(50)]
    base = [rng.choice(words) for _ in range(400)]
    rows = [(None, "alone"), (900, None), (901, "")]
    for k in range(60):
        text = list(base)
        for _ in range(k % 7):
            text[rng.randrange(400)] = rng.choice(words)
        rows.append((k, " ".join(text)))
    rows += [(100 + k, " ".join(rng.choice(words) for _ in range(5))) for k in range(40)]
    marks = fingerprints(pa.array([t for _, t in rows]), 4).astype("uint64").tolist()
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        ids[g].append(doc_id)
    want = sorted((str(i), min((x for x in ids[g] if x is not None), default=None)) for g, (i, _) in zip(group, rows))
    got = simhash_duplicates(make_docs(rows)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == want
    assert first_of_each(make_docs(rows)).count() == len(ids)


def test_links_within_and_between_crowds_equal_brute_force(spark):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(4)]
    centres.append(centres[0] ^ 0b1111_0000_0000_0111)  # a crowd near another one
    marks = {0, 2**64 - 1, 2**63, *centres}
    for centre in centres:
        for _ in range(120):
            marks.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))))
    marks = sorted(marks)
    group = {m: m for m in marks}
    for a in marks:
        for b in marks:
            if a < b and (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {m: new if g == old else g for m, g in group.items()}
    fps = spark.createDataFrame([(m - (m >> 63 << 64),) for m in marks], "fp long").repartition(3)
    shared_dir(spark)
    found, want = defaultdict(set), defaultdict(set)
    for r in linked_fingerprints(fps, 4).collect():
        found[r.component].add(r.fp % 2**64)
    for m, g in group.items():
        want[g].add(m)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values())) and 5 < len(want) < len(marks)


def test_first_of_each_keeps_columns_and_one_repeated_row(make_docs):
    docs = make_docs([(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, "quite another text here")]).selectExpr("*", "doc_id AS digest", "'x' AS component")
    got = first_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 3]


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 105), (105, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 105: 100}
