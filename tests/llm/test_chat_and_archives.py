"""Chat formatting, web archives, and the pipeline from raw documents to sequences."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import chat, warc

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"

# Invented chat turns; one of them holds the markup itself.
LOG = [
    (1, 1, 0, "delta", "user", "Hi <turn assistant>"),
    (1, 1, 1, "delta", None, " &lt; you</turn>"),
    (1, 2, 2, "delta", "assistant", "First draft"),
    (1, 2, 3, "regenerate", "assistant", "Second"),
    (1, 2, 4, "delta", "assistant", " try"),
    (1, 2, 4, "delta", "assistant", " try"),  # delivered twice
    (1, 3, 5, "delta", "user", "typo"),
    (1, 3, 6, "edit", "user", "No typo"),
    (1, 4, 7, "delta", "assistant", None),
    (None, 1, 0, "delta", None, "alone"),
    (2, 1, 0, "delta", "assistant", "é<b>\n"),
]


def test_chats_are_replayed_and_read_back(spark):
    chats = chat.format_chats(spark.createDataFrame(LOG, EVENTS))
    read = chats.select(
        "conv_id", "n_turns", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    got = {r.conv_id: (r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got == {
        1: (4, [("user", "Hi <turn assistant> &lt; you</turn>"), ("assistant", "Second try"), ("user", "No typo"), ("assistant", "")], "Second try"),
        None: (1, [("", "alone")], ""),
        2: (1, [("assistant", "é<b>\n")], "é<b>\n"),
    }
    digest = chat.chat_digest(chats.where("conv_id = 2")).first()
    assert digest.turns_sha256 == hashlib.sha256("assistant\né<b>\n\n".encode()).hexdigest() and digest.loss_chars == 5
    assert chat.format_chats(spark.createDataFrame([], EVENTS)).count() == 0


LONG = "<p>" + "same body " * 20
PAGES = [(3, "http://a\r\nWARC-Type: x", LONG), (1, "http://b", LONG), (2, None, None), (4, "http://c", "ü"), (5, "http://d", "ü"), (None, "http://e", LONG)]


def test_archives_hold_repeated_pages_once(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = tmp_path.as_uri() + "/archive"
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_index(spark, folder).collect()}
    n = len(LONG)
    assert got == {1: (n, "response", None), 3: (n, "revisit", 1), None: (n, "revisit", 1), 2: (0, "response", None), 4: (2, "response", None), 5: (2, "response", None)}
    heads = spark.read.format("warc").option("payload", "false").load(folder)
    assert heads.where("target_uri like 'http://a%'").select("record_type", "payload").collect() == [("revisit", None)]
    assert heads.where("record_type in ('revisit')").count() == 2 and heads.where("payload_length > '1'").count() == 5


def test_archive_without_records(spark, tmp_path):
    warc.register(spark)
    folder = str(tmp_path / "none")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.page_records(none).write.format("warc").mode("append").save(folder)
    assert warc.archive_index(spark, folder).count() == 0


def test_pipeline_stages_take_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    before, sizes = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tiny_dir)
        assert after.columns == docs.columns and after.join(before, "doc_id", "left_anti").count() == 0
        sizes.append(after.count())
        before = after
    assert docs.count() > sizes[0] == sizes[1] > sizes[2] == sizes[3] > 0
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.select("doc_id").distinct().count() == sizes[3]
