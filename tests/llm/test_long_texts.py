"""Very long runs without spaces, addresses with thousands of parts, and tables with clashing columns; all values are made up for the test."""

import random
import time

from callgauge.llm.exact_dedup import exact_duplicates
from callgauge.llm.frames import without_rows
from callgauge.llm.pseudonyms import pseudonymise
from callgauge.llm.token_edits import redactions

LETTERS = "".join(random.Random(1).choices("abcdefXYZ0+", k=1_000_000))


def test_long_runs_take_seconds(make_docs):
    parts = "ann@" + ".".join(["x"] * 20_000)
    dashes = "1-" * 300_000
    rows = [(1, LETTERS), (2, parts), (3, f"{LETTERS} bob@example.com+eve@example.org"), (4, dashes), (5, "a@" + LETTERS)]
    start = time.monotonic()
    got = {r.doc_id: r for r in pseudonymise(make_docs(rows[:3] + rows[4:]), "secret").collect()}
    assert [got[k].n_replaced for k in (1, 2, 3, 5)] == [0, 1, 2, 0]
    assert got[2].text.endswith(parts[3:]) and "ann" not in got[2].text and "bob" not in got[3].text and "eve" not in got[3].text
    found = [redactions(text) for _, text in rows]
    assert [[e[2] for e in edits] for edits in found] == [[], ["[email]"], ["[email]", "[email]"], [], []]
    assert time.monotonic() - start < 60


def test_texts_of_one_partition_leave_memory(make_docs):
    rows = [(k, f"text {k % 500}") for k in range(2000)]
    got = exact_duplicates(make_docs(rows)).collect()
    assert sorted(r.keep_id for r in got if r.kept) == list(range(1500, 2000)) and {r.group_size for r in got} == {4}


def test_dropping_rows_with_clashing_names(make_docs):
    docs = make_docs([(1, "a"), (2, "b"), (2, "b")]).selectExpr("*", "1 AS gone", "2 AS gone_id", "3 AS digest")
    dropped = docs.where("doc_id = 1").selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest")
    assert [tuple(r) for r in without_rows(docs, dropped).collect()] == [(2, "b", 1, 2, 3)]
