"""The sentencepiece encoder against the public tokenizer library for rank files."""

import base64
import os

import pytest
import tiktoken

from matricula.llm import sentence_pieces

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n\n  a \t b　c\x1c\x1dd\x85e", "<|endoftext|> <unk> ▁x", "we'll they're 12 3½",
    "日本語 \U0001f469‍\U0001f467 \x00\x01", "a" * 30000, " " * 5000 + "x", "word Word WORD " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_public_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    assert sentence_pieces.read_ranks(path) == ranks
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "old") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    encoded = sentence_pieces.encode_documents(docs, ranks)
    done = sentence_pieces.decode_documents(encoded, ranks).collect()
    assert len(done) == len(rows)
    for row in done:
        assert row.token_ids == public.encode_ordinary(row.text or "") and row.decoded == (row.text or "")
    digests = sentence_pieces.encoding_digests(docs, ranks)
    assert {(r.doc_id, r.n_tokens) for r in digests.collect()} == {(r.doc_id, len(r.token_ids)) for r in done}
    assert sentence_pieces.encoding_digests(docs.limit(0), ranks).count() == 0


def test_ranks_with_gaps_are_refused():
    ranks = {bytes([b]): b for b in range(256)}
    sentence_pieces.serialise_model(ranks)
    with pytest.raises(ValueError, match="gaps"):
        sentence_pieces.serialise_model(ranks | {b"ab": 300})
    with pytest.raises(ValueError, match="single bytes"):
        sentence_pieces.serialise_model({bytes([b]): b for b in range(200)})


def test_a_token_that_no_merge_reaches():
    ranks = {bytes([b]): b for b in range(256)} | {b"abcd": 256}
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.serialise_model(ranks))
    assert list(encoder.encode("abcd abcd")) == [256, *b" abcd"]
