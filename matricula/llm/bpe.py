"""Byte-level BPE: encode texts to token ids and decode ids to text."""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE cuts a text before merging: contractions, then letters, digits or other
# signs with one leading space, then white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded pieces, and chunks of several pieces, that a task remembers before it starts
#: afresh; about 70 MB together.
REMEMBERED_PIECES, REMEMBERED_CHUNKS = 300_000, 50_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class ByteBpe:
    """A tokenizer read from the JSON definition of a byte-level BPE model."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        vocabulary = model["vocab"]
        letters = byte_letters()
        of_letter = {c: b for b, c in letters.items()}
        self.strings: dict[int, bytes] = {
            i: bytes(of_letter[c] for c in token) for token, i in vocabulary.items() if all(c in of_letter for c in token)}
        self.of_byte = [vocabulary[letters[b]] for b in range(256)]
        # The pair (a, b) has the key a << 32 | b; merge number ``rank`` makes ``merged[rank]``.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[a] << 32 | vocabulary[b]] = rank
            self.merged.append(vocabulary[a + b])
        self.special: dict[str, int] = {}
        for token in spec["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"unsupported options of the added token {token['content']!r}")
            self.special[token["content"]] = token["id"]
            self.strings[token["id"]] = token["content"].encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.pieces = regex.compile(PIECES)
        self.double_space = regex.compile(r"\p{White_Space}{2}")
        self.names = {i: str(i) for i in self.strings}
        self.known_pieces: dict[str, bytes] = {}
        self.known_chunks: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: merge the pair of lowest rank first, leftmost among equals.

        The symbols form a doubly linked list.  A queue entry is stale when its left symbol is
        gone or its pair has changed since; such entries are skipped.
        """
        of_byte, rank_of, merged = self.of_byte, self.ranks.get, self.merged
        symbols = [of_byte[b] for b in piece]
        n = len(symbols)
        # An entry is rank << 32 | place of the left symbol.
        queue = [
            rank << 32 | i for i in range(n - 1)
            if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        if not queue:
            return symbols
        heapify(queue)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            left, j = symbols[i], after[i]
            if left < 0 or j < 0 or rank_of(left << 32 | symbols[j]) != rank:
                continue
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (rank := rank_of(new << 32 | symbols[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | new)) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece, packed as 32-bit integers."""
        if (packed := self.known_pieces.get(piece)) is None:
            packed = array("I", self.merge(piece.encode())).tobytes()
            _remember(self.known_pieces, piece, packed, REMEMBERED_PIECES)
        return packed

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk that starts and ends where pieces do."""
        if (packed := self.known_chunks.get(chunk)) is None:
            pieces = self.pieces.findall(chunk)
            packed = b"".join([self._piece(piece) for piece in pieces])
            if len(pieces) > 1:
                _remember(self.known_chunks, chunk, packed, REMEMBERED_CHUNKS)
        return packed

    def _plain(self, text: str) -> bytes:
        if self.double_space.search(text):
            return b"".join([self._piece(piece) for piece in self.pieces.findall(text)])
        # Without runs of white space, a piece always ends before a space.
        first, *rest = text.split(" ")
        get, chunk = self.known_pieces.get, self._chunk
        return chunk(first) + b"".join([get(key := " " + word) or chunk(key) for word in rest])

    def encode(self, text: str) -> array:
        """Token ids of a whole text; added tokens are recognised, none is inserted."""
        ids = array("I")
        parts = self.cut.split(text) if self.cut else [text]
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                ids.frombytes(self._plain(part))
        return ids

    def forget(self) -> None:
        """Free the remembered pieces, for the worker process outlives its task."""
        self.known_pieces.clear()
        self.known_chunks.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids: their vocabulary strings joined, read as UTF-8."""
        strings = self.strings
        return b"".join([strings[i] for i in ids]).decode("utf-8", "replace")


def _remember(known: dict[str, bytes], text: str, packed: bytes, most: int) -> None:
    if len(text) < 64:
        if len(known) >= most:
            known.clear()
        known[text] = packed


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def read_definition(path: str | None = None) -> str:
    """The JSON definition at ``path``, or ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


TOKEN_IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
DECODED = T.StructField("decoded", T.StringType())


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole ``text``; null and empty texts have none."""
    return _with_columns(docs, definition, {TOKEN_IDS: lambda bpe, batch: _encode(bpe, batch["text"])})


def decode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of each ``token_ids``; null ids give an empty text."""
    return _with_columns(docs, definition, {DECODED: lambda bpe, batch: _decode(bpe, batch["token_ids"])})


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with both ``token_ids`` and ``decoded``, made in one pass over the texts."""
    return _with_columns(docs, definition, {
        TOKEN_IDS: lambda bpe, batch: _encode(bpe, batch["text"]),
        DECODED: lambda bpe, batch: _decode(bpe, batch["token_ids"])})


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8), one row per row of ``docs``.  A null text
    counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        names = bpe.names
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encode(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    ids = [bpe.encode(text.as_py() or "") for text in texts]
    ends = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join([i.tobytes() for i in ids]), np.int32))


def _decode(bpe: ByteBpe, token_ids: pa.Array) -> pa.Array:
    texts = [bpe.decode(ids.values.to_numpy().tolist() if ids.is_valid else ()) for ids in token_ids]
    return pa.array(texts, pa.string())


def _with_columns(docs: DataFrame, definition: str, makers: dict[T.StructField, Callable]) -> DataFrame:
    """``docs`` with columns made from each batch, one after the other; columns of their names are replaced."""
    docs = docs.drop(*[field.name for field in makers])
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            for field, make in makers.items():
                batch = pa.RecordBatch.from_arrays([*batch.columns, make(bpe, batch)], [*batch.schema.names, field.name])
            yield batch
        bpe.forget()

    return docs.mapInArrow(extend, T.StructType([*docs.schema.fields, *makers]))
