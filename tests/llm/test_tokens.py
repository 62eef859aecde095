"""Encoding, decoding and edit-aware counts, against the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callgauge.llm.bpe import Vocabulary, decode, encode, encode_documents, token_digests
from callgauge.llm.token_edits import TokenTree, count_changed, redactions, token_counts_after_edits

PIECES = ["'s", "'re", "'", "ll", " ", "  ", "\n", "\t", "a", "B", "é", "1", "½", "!", "…", " ", "日本", "😀", "<|endoftext|>", "<|endo", "text|>", "aaaa", "\x1c", "\x85", "\r\n", "the"]


@pytest.fixture(scope="module")
def vocab(tokenizer):
    return Vocabulary.read(tokenizer)


def test_encoding_equals_the_library(vocab, tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3000)] + ["a" * 3000, "", None]
    library = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, encode(vocab, pa.array(texts))):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert decode(vocab, ids.tolist()) == (text or "")


def test_decoding_replaces_broken_characters(vocab, tokenizer):
    ids = next(encode(vocab, pa.array(["😀"]))).tolist()[:1]
    assert decode(vocab, ids) == Tokenizer.from_file(tokenizer).decode(ids, skip_special_tokens=False)


def test_documents(make_docs, tokenizer):
    docs = make_docs([(1, "the cat"), (None, None), (1, "the cat")]).selectExpr("*", "'x' AS tokens")
    assert sorted((str(r.doc_id), len(r.ids), r.decoded) for r in encode_documents(docs, tokenizer).collect()) == [("1", 2, "the cat"), ("1", 2, "the cat"), ("None", 0, "")]
    assert [r.n_tokens for r in token_digests(make_docs([]), tokenizer).collect()] == []


def test_edits_count_like_encoding_again(vocab):
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choices(PIECES, k=1500))
        tree = TokenTree(text)
        count_changed([tree], vocab)
        for _ in range(8):
            start, length, new = rng.randint(0, len(text)), rng.choice([0, 1, 3, 900]), "".join(rng.choices(PIECES, k=rng.randint(0, 3)))
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length :]
            count_changed([tree], vocab)
            assert tree.lengths[1] == len(text)
            assert tree.tokens[1] == len(next(encode(vocab, pa.array([text]))))


def test_only_touched_stretches_are_encoded_again(make_docs, tokenizer):
    # The address is made up for the test.
    text = "some words " * 2000 + "someone@mail.example.com " + "more words " * 2000
    row = token_counts_after_edits(make_docs([(1, text)]), tokenizer, redactions).first()
    assert row.n_edits == 1 and row.n_tokens_after < row.n_tokens and row.n_encoded_again < 3000


def test_an_edit_of_a_short_text_encodes_only_the_words_around_it(make_docs, tokenizer):
    # The address is made up for the test.
    text = "some words " * 30 + "someone@mail.example.com " + "more words " * 30
    row = token_counts_after_edits(make_docs([(1, text)]), tokenizer, redactions).first()
    assert row.n_edits == 1 and row.n_tokens_after < row.n_tokens and row.n_encoded_again < 100
