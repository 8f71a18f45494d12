"""Packing tokenised examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of examples, each with its own attention block) and of
loss-bearing tokens. Examples are placed by vector bin packing: of the examples that still fit, the one whose demands
have the largest dot product with the room that is left goes in next, so that no limit runs out long before the others.
An example is cut only where nothing fits whole, and examples longer than a sequence are cut into full ones first.

Each task packs the examples it reads, keeping a bounded number of them waiting, and writes whole sequences. Nothing is
shuffled, and a lost task is simply packed again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventtally.llm.bpe_encoding import byte_alphabet
from eventtally.llm.text_hashing import text_slices

# Gaps below this are padded rather than filled with a sliver of an example.
LEAST_CUT = 32


@dataclass(frozen=True)
class Limits:
    """Room of a sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of an example; the first ``prompt`` of them bear no loss."""

    example: int
    start: int
    ids: np.ndarray
    prompt: int
    example_tokens: int

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.example, self.start, self.ids[:at], min(self.prompt, at), self.example_tokens)
        tail = Piece(self.example, self.start + at, self.ids[at:], max(self.prompt - at, 0), self.example_tokens)
        return head, tail


class Packer:
    """Takes pieces in, gives full sequences (lists of pieces) out; at most ``waiting`` pieces are held back."""

    def __init__(self, limits: Limits, waiting: int = 1024):
        self.limits = limits
        self.room = np.array([limits.tokens, 1, limits.loss_tokens], float)
        self.waiting = waiting
        self.pieces: list[Piece | None] = [None] * (waiting + 1)
        self.demand = np.full((3, waiting + 1), np.inf)
        self.free = list(range(waiting + 1))

    def __len__(self) -> int:
        return self.waiting + 1 - len(self.free)

    def _largest(self, tokens: int, loss: int, piece: Piece) -> int:
        """Tokens at the head of ``piece`` that fit the given room."""
        return min(tokens, piece.prompt + loss, len(piece.ids))

    def _hold(self, piece: Piece) -> None:
        slot = self.free.pop()
        self.pieces[slot] = piece
        self.demand[:, slot] = len(piece.ids), 1, len(piece.ids) - piece.prompt

    def _take(self, slot: int) -> Piece:
        piece = self.pieces[slot]
        self.pieces[slot] = None
        self.demand[:, slot] = np.inf
        self.free.append(slot)
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Hold ``piece`` for later; yields the sequences that this fills."""
        most = self.limits.tokens
        while len(piece.ids) >= most or len(piece.ids) - piece.prompt > self.limits.loss_tokens:
            full, piece = piece.cut(self._largest(most, self.limits.loss_tokens, piece))
            yield [full]
        if len(piece.ids):
            self._hold(piece)
        while not self.free:
            yield self._sequence()

    def _sequence(self) -> list[Piece]:
        found, left = [], np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        full = left.copy()
        while len(self) and left[0] > 0 and left[1] > 0:
            fits = (self.demand[0] <= left[0]) & (self.demand[2] <= left[2])
            weights = left / full / full
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, weights @ np.where(fits, self.demand, 0), -1))))
            elif left[0] >= LEAST_CUT and left[2] >= LEAST_CUT:
                there = np.isfinite(self.demand[0])
                piece = self._take(int(np.argmax(np.where(there, weights @ np.where(there, self.demand, 0), -1))))
                piece, rest = piece.cut(self._largest(int(left[0]), int(left[2]), piece))
                self._hold(rest)
            else:
                break
            found.append(piece)
            left -= (len(piece.ids), 1, len(piece.ids) - piece.prompt)
        return found

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of all that still waits. The last one is cut into lengths that are powers of two."""
        while len(self):
            pieces = self._sequence()
            if len(self):
                yield pieces
                continue
            total, short = sum(len(piece.ids) for piece in pieces), []
            for bit in reversed(range(total.bit_length())):
                gap = total & (1 << bit)
                while gap:
                    piece = pieces.pop(0)
                    if len(piece.ids) > gap:
                        piece, rest = piece.cut(gap)
                        pieces.insert(0, rest)
                    short.append(piece)
                    gap -= len(piece.ids)
                if short:
                    yield short
                    short = []


@lru_cache(1)
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in ``path``, as a faster encoder of the same ids."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    alphabet = byte_alphabet()
    special = {t.content: i for i, t in Tokenizer.from_file(path).get_added_tokens_decoder().items()}
    ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    split = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
    return tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def pack_texts(
    texts: DataFrame,
    tokenizer_path: str,
    *,
    end_token: int = 1,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenise every text, end it with ``end_token`` and pack all of them into sequences.

    ``prompt_column`` may give the number of leading tokens that bear no loss (null: none). Returns one row per piece:
    ``(<id_column>, start, length, example_tokens, sequence_id, offset, ids)``, where ``start`` counts the example's
    tokens before the piece, ``offset`` the sequence's, and ``ids`` holds little-endian unsigned 32-bit numbers. Every
    token is in exactly one piece. A null or empty text is its end token alone; repeated rows are packed as often as they
    occur; other columns are not read. Each task ends with a few short sequences whose lengths are powers of two.
    """
    kind = texts.schema[id_column].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = byte_tokenizer(tokenizer_path), Packer(limits)
        sequence, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:6])]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[6], pa.binary())], list(fields))

        def sequences(source: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows, size
            for pieces in source:
                offset = 0
                for piece in pieces:
                    length = len(piece.ids)
                    ids = piece.ids.astype("<u4").tobytes()
                    rows.append((piece.example, piece.start, length, piece.example_tokens, sequence, offset, ids))
                    offset += length
                    size += length
                sequence += 1
                if size > 1 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0

        id_type = None
        for batch in text_slices(batches, "text"):
            id_type = batch.column("id").type
            for name, text, prompt in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "prompt"))):
                # The special tokens' strings in a text give their ids, as in the tokenizer itself.
                ids = np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_token))
                piece = Piece(name, 0, ids, min(max(prompt or 0, 0), len(ids)), len(ids))
                yield from sequences(packer.add(piece))
        yield from sequences(packer.finish())
        if rows:
            yield batch_of(rows)

    fields = {"id": kind, "start": "long", "length": "long", "example_tokens": "long"}
    fields |= {"sequence_id": "long", "offset": "long", "ids": "binary"}
    prompt = F.col(prompt_column).cast("long") if prompt_column else F.lit(None).cast("long")
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), prompt.alias("prompt"))
    out = rows.mapInArrow(packed, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
    return out.withColumnRenamed("id", id_column)


def pack_into_sequences(documents: DataFrame) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 2048 tokens, each with a checksum of its ids."""
    pieces = pack_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pack_into_sequences` for the documents table."""
    return pack_into_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
