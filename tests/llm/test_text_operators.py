"""Contamination, repeated passages, quality, language model, shards and pseudonyms over small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgauge.llm import language_model, quality
from callgauge.llm.decontaminate import contamination
from callgauge.llm.pseudonyms import permuted, pseudonymise
from callgauge.llm.repeats import repeated_passages, suffix_array
from callgauge.llm.shards import shard_documents

WORD = re.compile("[a-z0-9\x80-\U0010ffff]+")


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_contamination_equals_brute_force(spark, make_docs, pass_bytes):
    from callgauge.llm.decontaminate import with_contamination

    rng = random.Random(3)
    words = ["a", "b", "é", "Cd", "9"]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(0, 9)))) for k in range(8)] + [(8, None), (3, "b, b! a")]
    docs = [(k, rng.choice([" ", "\n", "-"]).join(rng.choices(words, k=rng.randint(0, 700 if k < 3 else 40)))) for k in range(30)] + [(None, None)]
    windows = {}
    for item, text in items:
        own = WORD.findall((text or "").lower())
        for k in range(max(1, len(own) - 4) if own else 0):
            windows.setdefault(tuple(own[k : k + 5]), set()).add(str(item))
    want = []
    for doc_id, text in docs:
        own, hit, found = WORD.findall((text or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want.append((str(doc_id), len(own), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = with_contamination(make_docs(docs), benchmark, "m", 5, pass_bytes).select("doc_id", "m.*").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    assert contamination(make_docs(docs), benchmark.limit(0)).where("contaminated").count() == 0


def test_suffix_array_sorts_suffixes():
    rng = random.Random(4)
    for _ in range(200):
        text = bytes(rng.choices(rng.choice([b"a", b"ab", b"abc", bytes(range(256))]), k=rng.randint(0, 60)))
        assert suffix_array(np.frombuffer(text, np.uint8), 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_equal_brute_force(make_docs, crowd):
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdé ", k=80))
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 60))) + shared[rng.randint(0, 60) :] + "".join(rng.choices("ab", k=9)) for _ in range(25)]
    texts += [texts[0], texts[0], "ab" * 60, "short", None, ""]
    raw, length = [(t or "").encode() for t in texts], 20
    seen = Counter(b[k : k + length] for b in raw for k in range(len(b) - length + 1))
    want = []
    for k, b in enumerate(raw):
        gone = {i + j for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for j in range(length)}
        want.append((k, len(b), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(b) if i not in gone)))
    got = repeated_passages(make_docs(enumerate(texts)), length, crowd).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_quality_learns_and_handles_missing_labels(spark, make_docs):
    rng = random.Random(7)
    # Made up for the test: shouting texts are the bad ones.
    rows = [(k, " ".join(rng.choices(["tea", "is", "served", "at", "five"], k=60)).upper() + "!!" * 9 if k % 3 == 0 else " ".join(rng.choices(["tea", "is", "served", "at", "five"], k=60))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(200)] + [(201, None)], "doc_id long, quality int")
    docs = make_docs([*rows, (None, None), (999, "")])
    scored = quality.with_quality(docs, quality.train(docs, labels), "score").collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id % 3 != 0) for r in scored if r.doc_id in range(200, 300))
    untrained = quality.with_quality(docs, quality.train(docs, labels.limit(0)), "score")
    assert {r.score for r in untrained.collect()} == {0.5}


def test_language_model_adds_up_and_beats_word_counts(make_docs):
    rng = random.Random(8)
    nouns = {"red": ["apple", "car"], "old": ["man", "tree"], "big": ["house"]}
    def text():
        return " ".join(f"{a} {rng.choice(nouns[a])}" for a in rng.choices(list(nouns), k=12))
    train = make_docs([(k, text()) for k in range(200)])
    model = language_model.train(train)
    words = [*nouns, *{n for x in nouns.values() for n in x}]
    # One-word texts: the chance of every first word and its end, of an empty text, and of an unknown word.
    rows = {r.doc_id: r for r in language_model.score(make_docs([*enumerate(words), (98, "new"), (99, None)]), model).collect()}
    assert rows[99].n_tokens == 1 and rows[98].n_known == 1 and rows[0].n_known == 2
    fresh = language_model.score(make_docs([(k, text()) for k in range(20)]), model).collect()
    assert all(r.score > r.base_score for r in fresh)
    assert model.tokens == 200 * 25 and math.isfinite(rows[98].score)
    assert language_model.score(make_docs([(1, "a")]), language_model.train(train.limit(0))).first().score == 0


def test_shards_are_even_and_keep_equal_texts_together(make_docs):
    rng = random.Random(9)
    texts = ["x" * rng.randint(0, 50) + str(rng.randrange(300)) for _ in range(900)] + ["copy"] * 40 + [None, None]
    got = shard_documents(make_docs(enumerate(texts)), 8).collect()
    sizes, homes, slots = Counter(), {}, {}
    for r in got:
        sizes[r.shard] += r["size"]
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.2 * sum(sizes.values()) / 8 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(make_docs([]), 8).count() == 0


def test_one_large_text_leaves_the_other_shards_even(make_docs):
    rows = [(k, "same text" * 50) for k in range(100)] + [(100 + k, f"text {k}" * 5) for k in range(700)]
    sizes = Counter()
    for r in shard_documents(make_docs(rows), 5).collect():
        sizes[r.shard] += r["size"]
    rest = sorted(sizes.values())[:-1]
    assert len(rest) == 4 and max(rest) < 1.5 * min(rest)


def test_permutation_is_one_to_one(spark):
    moved = [r[0] for r in spark.range(7 * 11).select(permuted(F.col("id"), 7, 11, "k", "t")).collect()]
    assert sorted(moved) == list(range(77)) and moved != list(range(77))


def test_pseudonyms_keep_formats_and_links(make_docs):
    # All values are made up for the test.
    card, wrong = "4539 1488 0343 6467", "4539148803436468"
    rows = [(1, f"card {card}, mail Ann.B@example.com"), (2, f"{card.replace(' ', '')} {wrong} 31.02.2024"), (3, "born 1990-05-17, 10.0.0.1, 123-45-6789, +1 (212) 555-0199."), (4, None), (5, "no values")]
    got = {r.doc_id: r for r in pseudonymise(make_docs(rows), "secret").collect()}
    first = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[1].text)[0]
    assert first != card and got[2].text == f"{first.replace(' ', '')} {wrong} 31.02.2024"
    assert "Ann.B" not in got[1].text and got[1].text.endswith("@example.com")
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, \d+\.\d+\.\d+\.\d+, \d{3}-\d\d-\d{4}, \+1 \(\d{3}\) \d{3}-\d{4}\.", got[3].text)
    assert [got[k].n_replaced for k in range(1, 6)] == [2, 1, 4, 0, 0] and got[4].text is None and got[5].text == "no values"
    assert pseudonymise(make_docs(rows), "other").where("doc_id = 1").first().text != got[1].text


def test_cards_next_to_other_numbers_get_their_pseudonym(make_docs):
    # All values are made up for the test.
    card, short, long_ = "5500 0055 5555 5559", "3782 822463 10005", "6200 0000 0000 0000 000"
    around = ["{}", "{} 12/27", "{} 123", "{} 12 27 123", "Invoice 42 {}", "in 2024 {} 1227", "7-{}-123", "{} 10.0.0.256", "42 {}, 1"]
    rows = [(k, shape.format(value)) for k, (shape, value) in enumerate((s, v) for v in (card, card.replace(" ", ""), card.replace(" ", "-"), short) for s in around)]
    rows += [(100, f"{card} {short} 9"), (101, f"{card} 2027-12-01"), (102, long_), (103, "5500 00555555 5559"), (104, "1 " * 9000), (105, "5500005555555559-a")]
    got = {r.doc_id: r for r in pseudonymise(make_docs(rows), "secret").collect()}
    name, other = got[0].text, got[3 * len(around)].text
    assert name != card and other != short
    names = [name, name.replace(" ", ""), name.replace(" ", "-"), other]
    assert [got[k].text for k in range(4 * len(around))] == [s.format(n) for n in names for s in around]
    assert all(got[k].n_replaced == 1 for k in range(4 * len(around)))
    assert got[100].text == f"{name} {other} 9" and got[100].n_replaced == 2
    assert got[101].text.startswith(name) and "2027-12-01" not in got[101].text and got[101].n_replaced == 2
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4} \d{3}", got[102].text) and got[102].n_replaced == 1
    assert got[103].text.replace(" ", "") == name.replace(" ", "")
    assert got[104].n_replaced == got[105].n_replaced == 0 and got[104].text == "1 " * 9000 and got[105].text == "5500005555555559-a"


def test_spellings_of_a_phone_number_share_a_pseudonym(make_docs):
    # All numbers are made up for the test.
    rows = enumerate(["+380 50 123 4567", "+380501234567", "+380-50-123-4567", "+44 20 7946 0958", "+442079460958", "+1 (212) 555-0199", "+12125550199"])
    got = [re.sub("[^+0-9]", "", r.text) for r in sorted(pseudonymise(make_docs(rows), "secret").collect())]
    assert got[0] == got[1] == got[2] != "+380501234567" and got[0].startswith("+380")
    assert got[3] == got[4] != "+442079460958" and got[3].startswith("+44")
    assert got[5] == got[6] != "+12125550199" and got[5].startswith("+1")
