"""Shards, web archives and conversations over small made-up tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from skuline.llm import quotations, sharding, web_archive


def test_shards_are_balanced_and_keep_copies_together(spark):
    texts = [None, "", "copy" * 9, "copy" * 9] + ["x" * (i * 37 % 500) + str(i) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[0] == shard[1] and shard[2] == shard[3]
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 3
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.balanced_shards(docs.limit(0), 7).count() == 0


def test_archives_read_back_as_written(spark, tmp_path):
    page = b"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + b"long " * 40
    payloads = {4: page, 9: page, 2: page, 5: b"small", 6: b"small", 7: None, 8: b"", 11: "é\n".encode() * 30_000}
    rows = [(k, None if k == 5 else f"https://shop.example/p/{k}?a=1#top", v) for k, v in payloads.items()]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary"), str(tmp_path / "warc"))
    records = web_archive.read_records(spark, str(tmp_path / "warc"))
    captures = web_archive.assemble_captures(records).collect()
    by_id = {int(bytes(c.metadata.payload).split(b":")[1]): c for c in captures}
    assert sorted(by_id) == sorted(payloads) and len(captures) == len(payloads)
    for k, c in by_id.items():
        payload = payloads[k] or b""
        assert c.response.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert c.response.http_length == len(payload)
        if k in (4, 9):
            assert c.response.record_type == "revisit" and c.response.refers_to == by_id[2].response.record_id
        else:
            assert c.response.record_type == "response" and bytes(c.response.payload) == payload
    assert by_id[5].request is None and bytes(by_id[4].request.payload) == b""


def test_conversations_without_quotations(spark):
    # made-up mail for this test
    messages = [
        (1, "Is the lamp in stock?"),
        (2, "Hello"),
        (3, "On Monday a customer wrote:\n> is the LAMP  in stock?\nYes, two are left."),
        (4, "> > Is the lamp in stock?\n> Yes, two are left.\nThen I take both."),
        (5, "Hello"),
        (6, "> hello\nWho is there?"),
        (7, None),
        (8, "> nobody wrote this\nLost reply"),
    ]
    rows = quotations.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    found = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.body) for r in rows}
    assert found == {
        1: (1, 0, None, "Is the lamp in stock?"),
        2: (2, 0, None, "Hello"),
        3: (1, 1, 1, "Yes, two are left."),
        4: (1, 2, 3, "Then I take both."),
        5: (5, 0, None, "Hello"),
        6: (5, 1, 5, "Who is there?"),
        7: (7, 0, None, ""),
        8: (8, 0, None, "Lost reply"),
    }
    empty = spark.createDataFrame([], "message_id long, text string")
    assert quotations.conversations(empty).where(F.col("depth") >= 0).count() == 0


def test_replies_that_quote_parts(spark):
    # made-up mail for this test
    messages = [
        (1, "Hi,\nIs the lamp in stock? I need two of them.\nThe desk is too wide for my room."),
        (2, "Hi,\nDo you deliver on Sundays?\nMy street is closed on weekdays."),
        (3, "> I need two of them.\nWe have five."),
        (4, "> Do you deliver on Sundays?\nNo.\n> My street is closed on weekdays.\nUntil when?\n> The desk is too wide for my room.\nTake the small one."),
        (5, "> I need two of them.\n> The desk is too\n> wide for my room.\nHow wide is it?"),
        (6, "> We have five.\nThanks"),
        (7, "> Until when?\nThanks"),
        (8, "> > We have five.\n> Thanks\nYou are welcome."),
        (9, "> > > Do you deliver on Sundays?\n> > This answer was never stored.\n> Nor was this one.\nA late reply"),
        (10, "> Hi,\n> this long question is not among the messages.\nAn answer to it"),
        (11, "> > Hi,\n> > Do you deliver on Sundays?\n> > My street is closed on weekdays.\n> No.\nA pity"),
    ]
    rows = quotations.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 3, 7: 4, 8: 6, 9: 2, 10: None, 11: 4}
    assert {r.message_id: r.conversation_id for r in rows} == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 1, 7: 2, 8: 1, 9: 2, 10: 10, 11: 2}
    assert next(r.body for r in rows if r.message_id == 4) == "No.\nUntil when?\nTake the small one."


def test_later_messages_that_repeat_single_lines_do_not_take_the_reply(spark):
    # made-up mail for this test
    messages = [
        (1, "The lamp is on the second shelf.\nThe desk is by the door.\nOn Monday she wrote:\nNothing."),
        (2, "The lamp is on the second shelf."),
        (3, "The desk is by the door."),
        (4, "On Monday she wrote:\n> The lamp is on the second shelf.\n> The desk is by the door.\nThank you.\nOn Tuesday he wrote:"),
        (5, "On Friday they wrote:\n\n> Thank you.\n> On Tuesday he wrote:\nWhat did he write?"),
    ]
    rows = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in rows.items()} == {1: None, 2: None, 3: None, 4: 1, 5: 4}
    assert [rows[i].body for i in (1, 4, 5)] == [messages[0][1], "Thank you.\nOn Tuesday he wrote:", "What did he write?"]
