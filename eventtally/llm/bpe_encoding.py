"""Exact byte-pair encoding and decoding of whole texts, however long a stretch without white space is.

Text is cut into pieces at white space and by the tokenizer's own pattern; a piece is encoded on its own. Merging a very
long piece (a run of letters with no space) takes one core long, so such a piece is halved again and again, the parts
are encoded in parallel, and each join is repaired: a window of tokens around it is encoded anew, growing until its
first token equals the left side's token there and its last the right side's. Every two neighbouring tokens are then
ones that encoding itself would leave side by side, which only the encoding of the whole piece satisfies.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventtally.llm.text_hashing import text_slices

# Stands for the end of a word; this byte occurs in no UTF-8 text.
_WORD_END = b"\xff"
# Pieces of more bytes than this are encoded as a tree of parts.
LEAF_BYTES = 4096
# Encoded words that a task remembers before it starts afresh.
_MOST_WORDS = 400_000

# Words of these characters need no Unicode normalisation, and lower-casing them has no special cases.
_PLAIN = re.compile(r"[!-~À-ÿ]+").fullmatch
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall
# Python's split() takes these control characters for white space; the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]").search


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary files of byte-level tokenizers."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts as the lower-casing word tokenizer in ``path`` does, without adding special tokens."""

    def __init__(self, path: str, leaf_bytes: int = LEAF_BYTES):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.leaf_bytes = leaf_bytes
        self._alphabet = byte_alphabet()
        suffix = model["end_of_word_suffix"]

        def spelled(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(self._alphabet[c] for c in token.removesuffix(suffix)) + _WORD_END * ends

        # Ranks say which merge comes first: a word's last byte takes up the end mark before any other merge.
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + _WORD_END: 256 + b for b in range(255)}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks.setdefault(spelled(left + right), len(ranks))
        self._core = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self._parts = {rank: part for part, rank in ranks.items()}
        self._ids = np.zeros(len(ranks), np.uint32)
        for token, i in model["vocab"].items():
            if token not in self.special and (rank := ranks.get(spelled(token))) is not None:
                self._ids[rank] = i
        self._words: dict[str, bytes] = {}
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.tokens = pa.array([self.library.id_to_token(i) or "" for i in range(size)])

    def _joined(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbouring parts of a piece, from their own encodings; ``left`` grows into it."""
        width = 4
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            window = self._core.encode_single_piece(b"".join(map(self._parts.__getitem__, left[i:] + right[:j])))
            if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
                left[i:] = window
                left.extend(right[j:])
                return left
            width *= 2

    def _piece(self, piece: bytes) -> list[int]:
        if len(piece) <= self.leaf_bytes:
            return self._core.encode_single_piece(piece)
        leaves, start = [], 0
        while (end := start + self.leaf_bytes) < len(piece) - 1:  # the end mark stays with the byte before it
            while piece[end] & 0xC0 == 0x80:  # a character's later bytes stay with its first
                end += 1
            if end >= len(piece) - 1:
                break
            leaves.append(piece[start:end].decode())
            start = end
        with ThreadPoolExecutor(os.cpu_count()) as pool:  # encoding a string, unlike single pieces, lets other threads run
            parts = list(pool.map(self._core.encode_ordinary, leaves))
        parts.append(self._core.encode_single_piece(piece[start:]))
        while len(parts) > 1:
            pairs = [self._joined(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def _word(self, word: str) -> bytes:
        if _PLAIN(word) and "<|" not in word:
            pieces = [piece.encode() for piece in _PLAIN_PIECES(word.lower())]
        elif any(token in word for token in self.special):
            return np.array(self.library.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        else:
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
            pieces = [bytes(map(self._alphabet.__getitem__, piece)) for piece, _ in split]
        ranks = [rank for piece in pieces if piece for rank in self._piece(piece + _WORD_END)]
        return self._ids[ranks].tobytes() if ranks else b""

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        words = re.findall(r"[^ \t\n\r]+", text) if _SEPARATORS(text) else text.split()
        known = self._words
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > _MOST_WORDS:
                known.clear()
        for word in words:
            if word not in known:
                known[word] = self._word(word)
        out = b"".join([known[word] for word in words])
        if len(text) > 1 << 20:  # a long text may hold very long words
            known.clear()
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of token ids: the tokens as the vocabulary spells them, separated by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(texts: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to: ``(<id_column>, ids, decoded)``.

    One row per input row, in any order; repeated rows stay. A null text counts as empty, which gives no ids. Other
    columns of ``texts`` are not read. ``tokenizer_path`` names a tokenizer file that every executor has.
    """
    kind = texts.schema[id_column].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in text_slices(batches, "text"):
            found = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, encoder.decode(ids)], ["id", "ids", "decoded"])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(documents, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
