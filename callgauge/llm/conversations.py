"""Repairing conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then questions and answers in turn. The
cheapest edits that make one are found turn by turn: for each place in that pattern the
best way to get there survives. The survivors form a tree. As soon as they share their
first edits, those are final and leave the tree, so a long conversation is never held in
memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: What edits cost; a turn that stays although it is cut off costs extra.
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: From any place, two inserts and one deletion at most put a path where any other one stands, so a path that lags further behind is lost.
HOPELESS = 2 * INSERT + DELETE

# Places in the pattern: nothing yet, after the system turn, after a question, after an answer.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_PLACE = (2, 2, 3, 2)
#: Turns to insert at the end to complete the pattern.
_MISSING = (0, 2, 1, 0)


def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(place before, place after, cost, edits) of every sensible way to treat a turn.

    Inserted turns come right before the turn that needs them: later ones never cost more.
    """
    found = []
    for before in range(4):
        found.append((before, before, DELETE, "D"))
        if fault in ("blank", "duplicate"):
            continue
        at, cost, edits = before, CUT_OFF if fault else 0, ""
        for _ in range(3):
            if initial == _NEXT_ROLE[at][0]:
                found.append((before, _NEXT_PLACE[at], cost, edits + "K"))
            elif initial == "s" and at == 0:
                found.append((before, 1, cost, edits + "K"))
            found.append((before, _NEXT_PLACE[at], cost + REROLE, edits + "R"))
            at, cost, edits = _NEXT_PLACE[at], cost + INSERT, edits + "I"
    return found


class _Edit:
    """A node of the tree: edits up to and including one turn."""

    __slots__ = ("parent", "edits", "turn", "uses")

    def __init__(self, parent: _Edit | None, edits: str, turn: tuple[str, str] | None):
        self.parent, self.edits, self.turn = parent, edits, turn
        self.uses: list[_Edit] = []


class Repair:
    """The cheapest repair of one conversation, fed with its turns in order.

    Of equally cheap repairs the one whose letters (Delete, Insert, Keep, Rerole) sort
    first wins. Two survivors always differ in some letter already, so their order is
    carried along and decides ties between whole paths.
    """

    def __init__(self) -> None:
        self._root = _Edit(None, "", None)
        self._paths: dict[int, tuple[int, int, _Edit]] = {0: (0, 0, self._root)}  # place: cost, order, last edit
        self._known: dict[tuple[str, str | None], list] = {}
        self._place = 0
        self.letters: list[str] = []
        self.turns: list[dict[str, str]] = []

    def add(self, role: str, text: str, fault: str | None) -> None:
        kind = (role[:1], fault)
        best: dict[int, tuple[int, int, str, _Edit]] = {}
        for before, after, cost, edits in self._known.get(kind) or self._known.setdefault(kind, moves(*kind)):
            if before in self._paths:
                total, order, last = self._paths[before]
                way = (total + cost, order, edits, last)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        least = min(way[0] for way in best.values())
        best = {place: way for place, way in best.items() if way[0] <= least + HOPELESS}
        old = [last for _, _, last in self._paths.values()]
        order = {place: k for k, place in enumerate(sorted(best, key=lambda p: best[p][1:3]))}
        self._paths = {}
        for place, (total, _, edits, last) in best.items():
            new = _Edit(last, edits, (role, text))
            last.uses.append(new)
            self._paths[place] = (total, order[place], new)
        for node in old:
            while not node.uses and node.parent:
                node.parent.uses.remove(node)
                node = node.parent
        while len(self._root.uses) == 1:
            self._root = self._root.uses[0]
            self._root.parent = None
            self._emit(self._root.edits, self._root.turn)
            self._root.turn = None

    def finish(self) -> int:
        """Settle what is still open; gives the cost of the whole repair."""
        ends = [(total + INSERT * _MISSING[place], order, "I" * _MISSING[place], last) for place, (total, order, last) in self._paths.items()]
        cost, _, missing, last = min(ends, key=lambda end: end[:3])
        open_ = []
        while last is not self._root:
            open_.append(last)
            last = last.parent
        for node in reversed(open_):
            self._emit(node.edits, node.turn)
        self._emit(missing, None)
        return cost

    def _emit(self, edits: str, turn: tuple[str, str] | None) -> None:
        self.letters.append(edits)
        for letter in edits:
            if letter == "D":
                continue
            role, text = turn if letter != "I" else ("", "")
            system = letter == "K" and self._place == 0 and role[:1] == "s"
            self.turns.append({"role": role if letter == "K" else _NEXT_ROLE[self._place], "text": text})
            self._place = 1 if system else _NEXT_PLACE[self._place]


class _Conversation:
    """One conversation as its turns come in."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.faults = conv_id, Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if fault:
            self.faults[fault] += 1
        self.repair.add(role, text, fault)

    def row(self) -> dict:
        cost = self.repair.finish()
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": "".join(self.repair.letters), "repaired": self.repair.turns}


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_ROW = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired", _TURNS)])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of conversation and turn."""
    now, rows, size = None, [], 0
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    rows.append(now.row())
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, _ROW)
                    rows, size = [], 0
                now = _Conversation(conv_id)
            size += len(text) + 64
            now.add(turn, role, text, fault)
    if now:
        yield pa.RecordBatch.from_pylist([*rows, now.row()], _ROW)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest edits that mend it, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by number, missing numbers first; turns of one number by role, then
    text. A null role or text is one space. A turn has one fault at most: it is blank, or
    repeats an earlier turn's role and text, or doesn't end in ``.``, ``!`` or ``?``.
    ``gaps`` counts the numbers missing between the first and the last. ``audit`` has one
    letter per edit: Keep, Delete, Rerole, Insert. Turns without a ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    # Partitioned by conversation once; looking for repeats then only sorts.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    marked = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).select("*", fault.alias("fault")).drop("copy")
    kind = "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>"
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "fault").mapInArrow(_repaired, kind)
