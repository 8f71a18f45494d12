"""Chat conversations as a forest of shared turns, ready for training with tree attention.

Conversations that begin with the same turns share these as nodes of a tree. The nodes are laid out depth first in one
long token stream, each shared turn once. A node's position ids go on from its parent's, and its tokens attend to
themselves and to the intervals of the stream that hold its ancestors, so each conversation reads as if it stood alone.

The order is that of the nodes' paths, so the stream is made by a range partitioning of the nodes. Only the token count
of each partition and the nodes above its last one pass through the driver.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. Control strings within roles and texts are broken
up by a backslash after their first character, and backslashes are doubled, which can be undone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.sequence_packing import byte_tokenizer
from eventtally.session import checkpoint_root

BEGIN, END = "<s>", "</s>"
_BACKSLASH = re.compile(r"\\")
_CONTROL = re.compile(r"([<\[])(?=/?s>|/?INST\]|\|endoftext\|>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"((?:\\.|[^\\\n])*)\n(.*)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _CONTROL.sub(r"\1\\", _BACKSLASH.sub(r"\\\\", text))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What comes before the text, the escaped text, and what ends the turn."""
    return f"{BEGIN}{escape(role)}".replace("\n", "\\\n") + "\n", escape(text), END


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted.removeprefix(BEGIN).removesuffix(END)).groups()
    return unescape(role), unescape(text)


def _turn_rows(conversations: DataFrame, tokenizer_path: str, loss_role: str) -> DataFrame:
    """A row per turn of each conversation: its path of turns so far, and its tokens."""
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for conversation, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                path = ""
                for depth, turn in enumerate(turns):
                    parts = format_turn(turn["role"], turn["text"])
                    path += hashlib.sha256("".join(parts).encode()).hexdigest()[:24]
                    ids = [tokenizer.encode_to_numpy(part, disallowed_special=()) for part in parts]
                    masked = len(ids[1]) if turn["role"] == loss_role else 0
                    tokens = np.concatenate(ids).astype("<u4")
                    rows.append((conversation, depth, path, tokens.tobytes(), len(tokens), len(ids[0]), masked))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
                        rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    fields = f"conv_id {kind}, depth long, path string, ids binary, length long, loss_start long, loss_length long"
    schema = pa.schema(
        [("conv_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()), ("depth", pa.int64())]
        + [("path", pa.string()), ("ids", pa.binary())]
        + [(name, pa.int64()) for name in ("length", "loss_start", "loss_length")]
    )
    return whole.mapInArrow(formatted, fields)


def _above(stack: list[tuple[str, int, int]], path: str) -> list[tuple[str, int, int]]:
    """The part of a stack of ``(path, start, end)`` that lies above ``path``."""
    while stack and not (path.startswith(stack[-1][0]) and len(path) > len(stack[-1][0])):
        stack = stack[:-1]
    return stack


def lay_out(nodes: DataFrame) -> DataFrame:
    """Depth-first places of ``nodes (path, length, ...)`` in one stream.

    Adds ``start`` (the node's first token in the stream), ``position`` (the position id of that token) and
    ``ancestors`` (intervals of the stream to attend to besides the node itself; neighbouring ones are merged).
    """
    ordered = nodes.repartitionByRange("path").sortWithinPartitions("path").checkpoint()

    def tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first, stack = 0, None, []
        for batch in batches:
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                first = path if first is None else first
                stack = [*_above(stack, path), (path, total, total + length)]
                total += length
        if first is not None:
            columns = [[TaskContext.get().partitionId()], [total], [first], [[s[0] for s in stack]], [[s[1] for s in stack]], [[s[2] for s in stack]]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["partition", "total", "first", "paths", "starts", "ends"])

    fields = "partition long, total long, first string, paths array<string>, starts array<long>, ends array<long>"
    begins, offset, stack = {}, 0, []
    for row in sorted(ordered.select("path", "length").mapInArrow(tails, fields).collect()):
        stack = _above(stack, row.first)
        begins[row.partition] = offset, stack
        own = [(path, offset + a, offset + b) for path, a, b in zip(row.paths, row.starts, row.ends)]
        stack = [*_above(stack, own[0][0]), *own]
        offset += row.total

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, stack = begins.get(TaskContext.get().partitionId(), (0, []))
        for batch in batches:
            starts, positions, intervals = [], [], []
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                stack = _above(stack, path)
                merged = []
                for _, a, b in stack:
                    if merged and merged[-1]["end"] == a:
                        merged[-1] = {"start": merged[-1]["start"], "end": b}
                    else:
                        merged.append({"start": a, "end": b})
                starts.append(at)
                positions.append(sum(b - a for _, a, b in stack))
                intervals.append(merged)
                stack = [*stack, (path, at, at + length)]
                at += length
            interval = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            added = [pa.array(starts, pa.int64()), pa.array(positions, pa.int64()), pa.array(intervals, interval)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "start", "position", "ancestors"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ordered.schema)
    return ordered.mapInArrow(placed, f"{fields}, start long, position long, ancestors array<struct<start: long, end: long>>")


def build_prefix_tree(conversations: DataFrame, tokenizer_path: str, *, loss_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """Format ``conversations (conv_id, turn, role, text)`` and merge those that share their first turns.

    Returns the nodes and the conversations' places in the tree. Nodes are ``(path, ids, length, loss_start,
    loss_length, start, position, ancestors)``: the turn's tokens as little-endian unsigned 32-bit numbers, which of them
    bear loss (the text of ``loss_role`` turns), and what :func:`lay_out` adds. Places are ``(conv_id, depth, path)``, one
    row per turn. Turns follow each other by ``turn``, then by role and text; null roles and texts count as empty, rows
    with a null ``conv_id`` form one conversation, and repeated rows are repeated turns. Other columns are not read. A
    path grows with the number of turns before it, so one conversation should not have tens of thousands.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _turn_rows(conversations, tokenizer_path, loss_role).checkpoint()
    columns = ("ids", "length", "loss_start", "loss_length")
    nodes = turns.groupBy("path").agg(*(F.first(column).alias(column) for column in columns))
    return lay_out(nodes), turns.select("conv_id", "depth", "path")


def read_conversations(nodes: DataFrame, places: DataFrame, tokenizer_path: str) -> DataFrame:
    """Conversations as the tree's tokens hold them: ``(conv_id, turns, loss_text, formatted)``.

    ``turns`` is an array of ``(role, text)``; ``loss_text`` is the unescaped text of all tokens that bear loss.
    """
    kind = places.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_tokenizer(tokenizer_path).decode
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, losses, formatted = [], [], []
            for nodes in batch.column("nodes").to_pylist():
                ids = [np.frombuffer(node["ids"], "<u4").tolist() for node in nodes]
                texts = [decode(part) for part in ids]
                turns.append([dict(zip(("role", "text"), parse_turn(text))) for text in texts])
                spans = [(node["loss_start"], node["loss_start"] + node["loss_length"]) for node in nodes]
                losses.append("".join(unescape(decode(part[a:b])) for part, (a, b) in zip(ids, spans)))
                formatted.append("".join(texts))
            columns = [batch.column("conv_id"), pa.array(turns, turn_type), pa.array(losses, pa.string()), pa.array(formatted, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "loss_text", "formatted"])

    rows = places.join(nodes, "path").groupBy("conv_id")
    whole = rows.agg(F.sort_array(F.collect_list(F.struct("depth", "ids", "loss_start", "loss_length"))).alias("nodes"))
    return whole.mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted string")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` into a prefix tree; counts and digests of each as read back from the tree's tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = read_conversations(*build_prefix_tree(conversations, path), path)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
