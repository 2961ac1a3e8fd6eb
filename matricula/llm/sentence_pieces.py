"""Byte-level BPE through sentencepiece: a rank file becomes a sentencepiece model.

A rank file lists every token as base64 bytes with its rank, which is also its id.  The model
is written straight from that list, nothing is trained: each token is a piece whose letters
stand for its bytes, scored by its negative rank, so that sentencepiece joins the neighbours
whose union has the lowest rank first, as byte-level BPE does.  The text is left as it is
(identity normalisation) and cut into pre-tokens first; merges never cross their borders.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as protocol

from matricula.llm.bpe import PIECES, byte_letters

#: Pre-tokens whose ids a worker remembers before it starts afresh, none longer than
#: ``LONGEST_REMEMBERED`` characters; about 20 MB.
REMEMBERED, LONGEST_REMEMBERED = 100_000, 32


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks at ``path``, or in ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model with the tokens of ``ranks``, whose ranks must be 0, 1, 2, ..."""
    by_rank = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in by_rank] != list(range(len(ranks))):
        raise ValueError("the ranks must be 0, 1, 2, ... without gaps")
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
    letters = {b: ord(letter) for b, letter in byte_letters().items()}
    model = protocol.ModelProto()
    for rank, token in enumerate(by_rank):
        model.pieces.add(piece=token.decode("latin-1").translate(letters), score=-rank)
    # sentencepiece asks for a piece that stands for unknown text; no text ever needs it.
    model.pieces.add(piece="<unk>", score=0, type=protocol.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = protocol.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(by_rank)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PieceEncoder:
    """Encodes and decodes texts with a model that ``serialise_model`` made."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pre_tokens = regex.compile(PIECES)
        letters = byte_letters()
        self.letters = {b: ord(letter) for b, letter in letters.items()}
        of_letter = {ord(letter): b for b, letter in letters.items()}
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor) - 1)]
        self.strings = [piece.translate(of_letter).encode("latin-1") for piece in pieces]
        # A pre-token that is itself a token is that token, even where merges don't lead to it.
        merged = self.processor.encode(pieces, num_threads=1)
        self.whole = {self.strings[i]: array("I", [i]).tobytes() for i, ids in enumerate(merged) if ids != [i]}
        self.known: dict[str, bytes] = {}

    def _encode_new(self, pre_tokens: list[str]) -> dict[str, bytes]:
        raw = [token.encode() for token in pre_tokens]
        mapped = [token.decode("latin-1").translate(self.letters) for token in raw]
        packed = [array("I", ids).tobytes() for ids in self.processor.encode(mapped, num_threads=1)]
        return {token: self.whole.get(b, ids) for token, b, ids in zip(pre_tokens, raw, packed, strict=True)}

    def encode(self, text: str) -> array:
        """Token ids of a whole text; no special token is recognised or inserted."""
        pre_tokens = self.pre_tokens.findall(text)
        known = self.known
        fresh = self._encode_new([token for token in dict.fromkeys(pre_tokens) if token not in known])
        ids = array("I", b"".join([known.get(token) or fresh[token] for token in pre_tokens]))
        if len(known) + len(fresh) > REMEMBERED:
            known.clear()
        if len(fresh) <= REMEMBERED:
            known.update((token, packed) for token, packed in fresh.items() if len(token) <= LONGEST_REMEMBERED)
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        strings = self.strings
        return b"".join([strings[i] for i in ids])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole ``text``; null and empty texts have none.

    All other columns stay; a column ``token_ids`` is replaced.
    """
    def ids(encoder: PieceEncoder, batch: pa.RecordBatch) -> pa.Array:
        return pa.array([encoder.encode(text.as_py() or "") for text in batch.column("text")], pa.list_(pa.int32()))

    return _with_column(docs, ranks, "token_ids", T.ArrayType(T.IntegerType()), ids)


def decode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``decoded``, the text of each ``token_ids``; null ids give an empty text.

    Bytes that aren't UTF-8 become replacement characters.  A column ``decoded`` is replaced.
    """
    def texts(encoder: PieceEncoder, batch: pa.RecordBatch) -> pa.Array:
        return pa.array([encoder.decode(ids.as_py() or ()).decode("utf-8", "replace") for ids in batch.column("token_ids")], pa.string())

    return _with_column(docs, ranks, "decoded", T.StringType(), texts)


def _with_column(docs: DataFrame, ranks: dict[bytes, int], name: str, kind: T.DataType, make) -> DataFrame:
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(serialise_model(ranks))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, make(encoder, batch)], [*batch.schema.names, name])

    return docs.mapInArrow(extend, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by single spaces)
    and ``decoded_sha256`` (of the decoded bytes), one row per row of ``docs``, repeated rows
    included.  A null text counts as empty.  Ids and texts never leave the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(serialise_model(ranks))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append((
                    len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids)).hexdigest()))
            counts, of_ids, of_bytes = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
