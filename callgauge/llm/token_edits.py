"""Token counts that follow edits without encoding a whole text again.

A text is cut into stretches at places where a non-space meets white space; no token
crosses such a place, whatever stands further away. A tree over the stretches sums
their lengths and token counts. An edit re-encodes only the stretches it touches, and
their neighbours when it changed the white space that parts them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.bpe import Vocabulary, encode
from callgauge.llm.frames import add_from_text

#: Characters in a stretch at least, a few words.
STRETCH = 32
_CUT = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_BLANK = regex.compile(r"\p{White_Space}")

#: What the redaction report masks: secrets in assignments, e-mail addresses, phone numbers, long numbers.
REDACTIONS = regex.compile(r"""(?<secret>(?<=[=:]\s?")[0-9a-fA-F]{32,}(?="))|(?<email>(?:\G|(?<![\w.+-]))[\w.+-]++@[\w-]++(?:\.[\w-]++)++)|(?<phone>\+\d[\d ().-]{7,}\d)|(?<number>(?<!\d)\d{9,}(?!\d))""")

#: Every redaction has one of these characters.
_HINT = regex.compile(r'[\d@"]')


class TokenTree:
    """The stretches of one text as leaves, with length and token sums above them."""

    def __init__(self, text: str, stretch: int = STRETCH):
        cuts = [0]
        while m := _CUT.search(text, cuts[-1] + stretch):
            cuts.append(m.start())
        self.parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.size = 1 << (len(self.parts) - 1).bit_length()
        self.lengths, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for sums, values in ((self.lengths, map(len, self.parts)), (self.tokens, ())):
            for k, value in enumerate(values):
                sums[self.size + k] = value
            for node in range(self.size - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        self.changed = set(range(len(self.parts)))

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf holding character ``at`` (the last one for the text's end), and the place within it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.lengths[node] and self.lengths[node + 1]:
                at -= self.lengths[node]
                node += 1
        return node - self.size, at

    def _set(self, sums: list[int], leaf: int, value: int) -> None:
        node = leaf + self.size
        change = value - sums[node]
        while change and node:
            sums[node] += change
            node //= 2

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.parts) and not self.parts[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.parts) else None

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` of the present text; what lies beyond its end is ignored."""
        start = min(max(start, 0), self.lengths[1])
        length = min(max(length, 0), self.lengths[1] - start)
        first, at = self._leaf(start)
        last = self._leaf(start + length - 1)[0] if length else first
        joined = "".join(self.parts[first : last + 1])
        joined = joined[:at] + text + joined[at + length :]
        while (k := self._neighbour(first, -1)) is not None and not (joined and _BLANK.match(joined[0])):
            joined, first = self.parts[k] + joined, k
        while (k := self._neighbour(last, 1)) is not None and (not joined or _BLANK.match(joined[-1])):
            joined, last = joined + self.parts[k], k
        for leaf in range(first, last + 1):
            self.parts[leaf] = joined if leaf == first else ""
            self._set(self.lengths, leaf, len(self.parts[leaf]))
            self.changed.add(leaf)


def count_changed(trees: list[TokenTree], vocab: Vocabulary) -> list[int]:
    """Encode the changed stretches of all trees together and update the sums; gives the characters encoded per tree."""
    work = [(tree, leaf) for tree in trees for leaf in sorted(tree.changed)]
    for (tree, leaf), ids in zip(work, encode(vocab, pa.array([tree.parts[leaf] for tree, leaf in work], pa.string()))):
        tree._set(tree.tokens, leaf, len(ids))
    done = [sum(len(tree.parts[leaf]) for leaf in tree.changed) for tree in trees]
    for tree in trees:
        tree.changed = set()
    return done


def token_counts_after_edits(docs: DataFrame, tokenizer: str, edits: Callable[[str], list[tuple[int, int, str]]]) -> DataFrame:
    """Per document its token count before and after ``edits``, the edits made, and the characters encoded again for them.

    ``edits`` gives (start, length, replacement) for a text, applied in turn, each to
    the text the one before it left. A null text counts as empty. Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.read(tokenizer)))
    names = ["n_tokens", "n_tokens_after", "n_edits", "n_encoded_again"]

    def run(column: pa.Array) -> pa.Array:
        rows, vocab = [], Vocabulary(**sent.value)
        for start in range(0, len(column), 256):
            texts = [x.as_py() or "" for x in column[start : start + 256]]
            made = [edits(text) for text in texts]
            # A text that nothing edits is counted in one piece.
            trees = [TokenTree(text, STRETCH if changes else len(text) + 1) for text, changes in zip(texts, made)]
            count_changed(trees, vocab)
            before = [tree.tokens[1] for tree in trees]
            for tree, changes in zip(trees, made):
                for change in changes:
                    tree.edit(*change)
            again = count_changed(trees, vocab)
            rows += zip(before, (tree.tokens[1] for tree in trees), map(len, made), again)
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names)

    kind = f"struct<{','.join(f'{n}:long' for n in names)}>"
    return add_from_text(docs.select("doc_id", "text"), "counts", kind, run).select(F.col("doc_id").cast("long").alias("doc_id"), "counts.*")


def redactions(text: str) -> list[tuple[int, int, str]]:
    """Edits that put the kind of value, such as [email], in place of each sensitive one; last first, so places stay right."""
    if not _HINT.search(text):
        return []
    return [(m.start(), m.end() - m.start(), f"[{m.lastgroup}]") for m in reversed(list(REDACTIONS.finditer(text)))]
