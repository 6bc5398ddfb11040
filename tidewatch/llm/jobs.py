"""Corpus jobs over a folder of Parquet tables: `documents`, `labels` and `pages`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    exact_dedup,
    filter_audit,
    line_dedup,
    packing,
    quality,
    secret_scan,
    sentencepiece_bpe,
    sharding,
    simhash,
    token_files,
    warc,
)
from tidewatch.llm.columns import text_of
from tidewatch.workspace import run_dir

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of their decoding."""
    model = _vocabulary("piece_bpe_32k.model")
    ids = sentencepiece_bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    return sentencepiece_bpe.decode_texts(ids, model).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 24 shards of near-equal bytes, equal texts side by side."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", text_of().alias("text"))
    sized = docs.select(
        "doc_id",
        (F.octet_length("text") + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("_text"),
    )
    return sharding.shard_by_bytes(sized, F.col("_text"), "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    prints = simhash.add_fingerprints(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "fingerprint")
    return simhash.near_groups(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, lines, lines dropped as widely repeated, and a digest of what is left."""
    docs = line_dedup.dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials found: counts per kind and every span."""
    docs = secret_scan.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *[count(r.kind) for r in secret_scan.RULES], listed.alias("spans")).withColumn(
        "base_sha256", F.sha2(F.col("spans").cast("binary"), 256)
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one row of it that stays."""
    return exact_dedup.dedup_exact(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, storing repeated payloads once, and list what was written."""
    warc.register(spark)
    folder = run_dir(spark, "warc")
    warc.page_records(_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    return warc.archive_index(spark, folder)


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality filter keeps it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.rate_quality(docs, model).select(
        "doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 tokens."""
    pieces = packing.cut_pieces(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_pieces(checked)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences, and list where each one lies in the files."""
    folder = run_dir(spark, "tokens")
    token_files.write_documents(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), folder, id_type="uint16")
    return token_files.read_documents(spark, folder).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, what five document filters remove in every order they can run in."""
    patterns = filter_audit.failure_patterns(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_audit.audit(patterns)
