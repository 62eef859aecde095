"""Repaired conversations, against trying every edit. All turns are made up for the test."""

import itertools
import random
import re

import pytest

from callgauge.llm.conversations import Repair, repair_conversations


def brute_force(turns):
    """(cost, letters, repaired turns) of the cheapest repair, by trying all of them."""
    best = None
    inserts = ["", "I", "II"]
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            letters = "".join(g + e for g, e in zip(gaps, [*edits, ""]))
            if best and 5 * letters.count("I") > best[0]:
                continue
            cost, roles, out, k = 5 * letters.count("I"), "", [], 0
            for letter in letters:
                role, text, fault = turns[k] if letter != "I" else ("", "", None)
                k += letter != "I"
                if letter == "D":
                    cost += 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 5 * (fault == "truncated") + (letter == "R")
                if letter != "K":
                    role = "assistant" if roles[-1:] == "u" else "user"
                roles += role[:1] or "?"
                out.append((role, text))
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best[:2]):
                    best = (cost, letters, out)
    return best


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_repair(seed):
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "user", "assistant", "assistant", "system", " ", ""]), f"t{k}", rng.choice([None, None, None, "blank", "truncated", "duplicate"])) for k in range(rng.randrange(5))]
    repair = Repair()
    for turn in turns:
        repair.add(*turn)
    cost = repair.finish()
    assert (cost, "".join(repair.letters), [(t["role"], t["text"]) for t in repair.turns]) == brute_force(turns)


def test_long_conversations_emit_early():
    repair = Repair()
    for k in range(20_000):
        repair.add("assistant" if k % 2 else "user", "Fine.", None)
    assert len(repair.turns) > 19_990
    assert repair.finish() == 0 and set(repair.letters) == {"K", ""}


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"), (1, None, "user", None),
        (2, 3, "user", "\t\n"), (None, 1, "user", "A."), (None, 2, "assistant", "B. "), (3, 1, None, "C."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS copy", "2 AS fault").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert got[1][1:8] == (2, 1, 1, 1, 2, 8, "DRRDD")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Be kind."), ("assistant", "Hello?")]
    assert got[2][1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert got[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[3][1:8] == (0, 0, 0, 0, 0, 2, "D")  # a lone turn costs less to delete than to answer
    assert repair_conversations(turns.limit(0)).collect() == []
