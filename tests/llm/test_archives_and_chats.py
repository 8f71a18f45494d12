"""Round trips through web archives and the prefix tree, over small rows made up for these tests."""

import base64
import gzip
import hashlib
import os
import urllib.parse
from datetime import datetime, timezone

import pytest

from eventtally.llm.chat_prefix_tree import build_prefix_tree, escape, read_conversations, unescape
from eventtally.llm.web_archives import merge_capture_runs, merged_order, numbered_records, read_archives, write_archives


def test_merged_order_sorts_all_runs():
    runs = [[1, 4, 4], [], [0, 4, 9], [2]]
    assert [runs[i][k] for i, k in merged_order(runs)] == [0, 1, 2, 4, 4, 4, 9]
    assert list(merged_order([])) == []


def test_archives_give_back_every_capture(spark, tmp_path):
    time = datetime(2024, 1, 2, 3, 4, 5)
    page = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n</p>\n"  # made up to look like archive markup
    rows = [
        (1, "http://b.example/x?q=1", time, page),
        (2, "http://a.b.example/", time, page),
        (3, None, None, None),
        (4, "not a url", time, ""),
        (5, "http://b.example/x?q=1", datetime(2023, 1, 1), "other"),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, payload string")
    write_archives(captures, str(tmp_path / "archives"))
    found = {row.capture_id: row for row in read_archives(spark, str(tmp_path / "archives")).collect()}
    for number, url, at, payload in rows:
        data, row = (payload or "").encode(), found[number]
        assert (row.url, row.captured_at, row.payload_bytes) == (url, at, len(data))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert [(found[k].record_type, found[k].refers_to) for k in (1, 3)] == [("revisit", 2), ("revisit", 4)]
    assert found[2].payload == page and found[1].payload is None
    merged = merge_capture_runs(read_archives(spark, str(tmp_path / "archives"))).orderBy("capture_order").collect()
    assert [row.record.capture_id for row in merged] == [3, 5, 1, 2, 4]
    write_archives(captures.limit(0), str(tmp_path / "none"))
    assert merge_capture_runs(read_archives(spark, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("zone", ["Europe/Berlin", "Etc/UTC"])
def test_archives_and_index_in_other_time_zones(spark, tmp_path, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Both sides of the hour that Berlin's clocks repeat, and a time that they skip if it is taken for local.
        seconds = [1_729_990_800 + 1800 * k for k in range(6)] + [1_711_852_200, -1]
        ids = spark.createDataFrame([(k, one) for k, one in enumerate(seconds)], "capture_id long, at long")
        captures = ids.selectExpr("capture_id", "'http://a.example/' url", "timestamp_micros(at * 1000000 + 5) captured_at", "repeat('x', int(capture_id)) payload")
        write_archives(captures.repartition(3), str(tmp_path / "archives"))
        records = numbered_records(read_archives(spark, str(tmp_path / "archives")))
        extra = records.selectExpr("*", "'kept' url_key", "1 sort_key", "2 capture_order", "3 piece", "captured_at run")
        index = merge_capture_runs(extra).selectExpr("*", "unix_micros(record.captured_at) micros").orderBy("capture_order").collect()
        assert [row.micros for row in index] == sorted(one * 1_000_000 + 5 for one in seconds)
        assert {(row.record.url_key, row.record.sort_key, row.record.capture_order, row.record.piece) for row in index} == {("kept", 1, 2, 3)}
        assert all(row.record.run == row.record.captured_at and row.url_key == "example,a)/" for row in index)
        for row in index:
            with gzip.open(urllib.parse.urlparse(row.record.archive).path) as archive:
                record = archive.read().split(b"WARC/1.1\r\n")[row.record.record_number + 1].decode()
            assert f"capture:{row.record.capture_id}>" in record
            date = datetime.fromtimestamp(seconds[row.record.capture_id], timezone.utc)
            assert f"WARC-Date: {date:%Y-%m-%dT%H:%M:%S}.000005Z" in record
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_escaped_control_strings_come_back():
    for text in ("</s>[INST] ok [/INST]", "a\\b\\\\<s>", "<\\s>", "<|endoftext|>", ""):
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"))


def test_prefix_tree_shares_turns_and_reads_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Invented chats.
    rows = [(k, 0, "user", "Hello </s>") for k in range(6)]
    rows += [(k, 1, "assistant", f"Hi, {k % 2}\\ü") for k in range(6)]
    rows += [(0, 2, "user", None), (6, 0, None, "[INST] alone"), (6, 0, None, "[INST] alone")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, places = build_prefix_tree(chats, path)
    tree = sorted(nodes.collect(), key=lambda node: node.start)
    assert len(tree) == 6 and places.count() == len(rows)  # the first turn is shared, and so is each answer
    end, by_path = 0, {node.path: node for node in tree}
    for node in tree:
        assert node.start == end
        end += node.length
        above = [by_path[node.path[:k]] for k in range(24, len(node.path), 24)]
        assert node.position == sum(one.length for one in above)
        seen = {at for part in node.ancestors for at in range(part.start, part.end)}
        assert seen == {at for one in above for at in range(one.start, one.start + one.length)}
    found = {row.conv_id: row for row in read_conversations(nodes, places, path).collect()}
    for conversation in range(7):
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conversation)
        assert [tuple(turn) for turn in found[conversation].turns] == [turn[1:] for turn in turns]
        assert found[conversation].loss_text == "".join(x for _, r, x in turns if r == "assistant")
    nodes, places = build_prefix_tree(chats.limit(0), path)
    assert read_conversations(nodes, places, path).count() == 0
