"""Repeated phrases, against brute force over small rows."""

import random
import re

import pytest

from callgauge.llm.phrases import levels, repeated_phrases


def brute_force(rows, length):
    """(id, words, removed, kept text) of each row, by comparing every window with all earlier ones."""
    found, seen = [], {}
    texts = {}
    for doc_id, text in rows:
        texts.setdefault((doc_id is not None, doc_id or 0), re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for key, words in sorted(texts.items()):
        gone = set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                gone.update(range(k, k + length))
            seen.setdefault(window, key)
        found.append((key[1] if key[0] else None, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return found


@pytest.mark.parametrize("length", [1, 3, 8, 20, 37])
def test_equals_brute_force(make_docs, length):
    rng = random.Random(length)
    words = [f"w{k}" for k in range(30)] + ["é", "W1", "a b"]
    passages = [[rng.choice(words) for _ in range(rng.randrange(5, 90))] for _ in range(8)]
    rows = [(None, " ".join(passages[0])), (500, None), (501, " \n "), (502, "one"), (503, "ha " * 300)]
    for doc_id in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(60))] for _ in range(5)]
        rows.append((doc_id, rng.choice([" ", "\t\n", "  "]).join(w for p in parts for w in p)))
    rows += [(90, rows[8][1]), (91, rows[8][1])]
    for held in (50, 1 << 21):
        got = [tuple(r) for r in repeated_phrases(make_docs(rows), length, held).collect()]
        assert sorted(got, key=str) == sorted(brute_force(rows, length), key=str)


def test_repeated_rows_keep_their_words(make_docs):
    text = " ".join(f"w{k}" for k in range(40))
    docs = make_docs([(1, text), (1, text), (2, text)]).selectExpr("*", "1 AS at", "'x' AS tag")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_phrases(docs).collect()) == [(1, 0), (1, 0), (2, 40)]
    assert repeated_phrases(make_docs([])).collect() == []


def test_lengths_double():
    assert levels(20) == [10, 20] and levels(5) == [5] and levels(100) == [13, 25, 50, 100]
