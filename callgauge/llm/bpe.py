"""Byte-level byte-pair encoding of many texts at once, and decoding.

Pre-tokens are found by character class over whole blocks of text. The different
pre-tokens of a block then merge together: their symbols lie in one flat array, and
in every round each word joins its lowest-ranked neighbouring pair, found by binary
search over the sorted pair keys.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import add_from_text
from callgauge.llm.words import span_hashes, text_blocks

OTHER, LETTER, NUMBER, SPACE = range(4)
_NONE = np.int64(1 << 40)


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.zeros(0x110000, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            classes[ord(m[0][0]) : ord(m[0][-1]) + 1] = value
    return classes


@dataclass
class Vocabulary:
    """Merges as sorted pair keys with their ranks and results, and the bytes of every id."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    symbols: np.ndarray
    pieces: list[bytes]
    special: dict[bytes, int]
    kinds: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file with a byte-level model and its plain GPT-style splitting."""
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        split, model = file["pre_tokenizer"], file["model"]
        if file["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or model["type"] != "BPE":
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in file["added_tokens"]):
            raise ValueError(f"{path} has special tokens with conditions")
        vocab, names = model["vocab"], _byte_names()
        size = 1 + max([*vocab.values(), *(t["id"] for t in file["added_tokens"])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(names[c] for c in token)
        special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        for token, i in special.items():
            pieces[i] = token
        symbols = np.zeros(256, np.int64)
        for name, b in names.items():
            symbols[b] = vocab[name]
        return cls(pairs[order], order, np.array([vocab[a + b] for a, b in merges], np.int64)[order], symbols, pieces, special, _character_classes())


def pre_tokens(data: np.ndarray, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte positions where pre-tokens start; ``texts`` are the starts of separate texts, with the end appended, and ``kinds`` the classes of code points.

    Contractions ('s 't 're 've 'm 'll 'd), then runs of letters, numbers or other
    characters with one space before them, then white space, which leaves its last
    character to what follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    code = lead.copy()
    wide = np.flatnonzero(lead >= 0x80)
    if len(wide):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
        p, b = at[wide], lead[wide]
        x, y, z = (padded[p + k] & 0x3F for k in (1, 2, 3))
        code[wide] = np.where(b < 0xE0, (b & 0x1F) << 6 | x, np.where(b < 0xF0, (b & 0x0F) << 12 | x << 6 | y, (b & 0x07) << 18 | x << 12 | y << 6 | z))
    kind = kinds[code]
    first = np.zeros(len(at) + 3, bool)
    first[np.searchsorted(at, texts)] = True
    first[len(at) :] = True
    inner = ~first[1 : len(at)]
    start = first[: len(at)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    start[1:] &= ~(inner & ~space[1:] & (code[:-1] == 32))
    start[:-1] |= inner & space[:-1] & ~space[1:]

    quotes = np.flatnonzero(start & (code == 39))
    if len(quotes):
        after = np.concatenate([code, np.zeros(3, np.int32)])
        a, b = after[quotes + 1], after[quotes + 2]
        a = np.where(first[quotes + 1], 0, a)
        b = np.where(first[quotes + 2], 0, b)
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        start[quotes[one | two] + 1] = False
        ends = np.concatenate([quotes[one] + 2, quotes[two] + 3])
        start[ends[ends < len(at)]] = True
    return at[start]


def merge_words(vocab: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to words given as flat symbols and their word numbers (ascending)."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols) > 1:
        pair = symbols[:-1] << 32 | symbols[1:]
        found = np.minimum(np.searchsorted(vocab.pairs, pair), len(vocab.pairs) - 1)
        rank = np.where((vocab.pairs[found] == pair) & (word[:-1] == word[1:]), vocab.ranks[found], _NONE)
        rank = np.append(rank, _NONE)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        open_ = best < _NONE
        chosen = np.flatnonzero(open_ & (rank == best))
        # In a run like "aaa" the pairs overlap: take every other one from the left.
        run = np.flatnonzero(np.concatenate([[True], np.diff(chosen) != 1])) if len(chosen) else chosen
        place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
        chosen = chosen[place % 2 == 0]
        symbols[chosen] = vocab.results[found[chosen]]
        gone = np.zeros(len(symbols), bool)
        gone[chosen + 1] = True
        done.append((symbols[~open_], word[~open_]))
        open_ &= ~gone
        symbols, word = symbols[open_], word[open_]
    done.append((symbols, word))
    symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def encode(vocab: Vocabulary, column: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text; special tokens written out in a text get their own id."""
    special = re.compile(b"|".join(re.escape(t) for t in sorted(vocab.special, key=len, reverse=True))) if vocab.special else None
    for _, data, texts in text_blocks(column):
        cuts, fixed = texts, {}
        if special:
            raw = data.tobytes()
            for a, b in zip(texts[:-1].tolist(), texts[1:].tolist()):
                fixed |= {m.start(): (m.end(), vocab.special[m[0]]) for m in special.finditer(raw, a, b)}
            if fixed:
                cuts = np.unique(np.concatenate([texts, np.array([*fixed, *(end for end, _ in fixed.values())])]))
        starts = pre_tokens(data, cuts, vocab.kinds)
        if fixed:
            inside = np.zeros(len(data), bool)
            for a, (b, _) in fixed.items():
                inside[a + 1 : b] = True
            starts = starts[~inside[starts]]
        ends = np.append(starts[1:], len(data))
        _, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = ends[sample] - starts[sample]
        ids, word = merge_words(vocab, vocab.symbols[data[_spans(starts[sample], sizes)]], np.repeat(np.arange(len(sample)), sizes))
        for k in np.flatnonzero(np.isin(starts[sample], list(fixed))).tolist() if fixed else ():
            a, b = np.searchsorted(word, [k, k + 1])
            ids = np.concatenate([ids[:a], [fixed[int(starts[sample[k]])][1]], ids[b:]])
            word = np.concatenate([word[:a], [k], word[b:]])
        at = np.searchsorted(word, np.arange(len(sample) + 1))
        sizes = np.diff(at)[which]
        ids = ids[_spans(at[which], sizes)]
        before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, texts)]
        yield from (ids[a:b] for a, b in zip(before[:-1].tolist(), before[1:].tolist()))


def decode(vocab: Vocabulary, ids: list[int]) -> str:
    """The text of a token sequence; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(vocab.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token ids and the text they decode to, with the tokenizer file at ``tokenizer``.

    A null text counts as empty and has no tokens. Repeated rows stay; other columns are ignored.
    """
    # Plain arrays and dicts: a broadcast object would need this package on the executors.
    sent = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.read(tokenizer)))

    def run(column):
        vocab = Vocabulary(**sent.value)
        ids = [x.tolist() for x in encode(vocab, column)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array([decode(vocab, x) for x in ids], pa.string())], ["ids", "decoded"])

    return add_from_text(docs.select("doc_id", "text"), "tokens", "struct<ids:array<int>,decoded:string>", run).select("doc_id", "tokens.*")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens, and digests of its comma-joined ids and of the decoded text.

    The same as digesting ``encode_documents``, without moving the ids out of the workers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.read(tokenizer)))

    def run(column):
        vocab = Vocabulary(**sent.value)
        rows = [(len(x), _digest(",".join(map(str, x))), _digest(decode(vocab, x))) for x in (y.tolist() for y in encode(vocab, column))]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return add_from_text(docs.select("doc_id", "text"), "tokens", "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>", run).select(F.col("doc_id").cast("long").alias("doc_id"), "tokens.*")
