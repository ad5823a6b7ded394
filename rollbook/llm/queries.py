"""Corpus preparation jobs over a folder of tables: ``documents`` and ``pages``, each as ``<name>.parquet``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    bpe, centroids, fingerprints, hard_negatives, html_extract, language, line_dedup, near_dedup, packing, quality, sharding,
    token_counts, url_filter)
from rollbook.llm.common import stored, utf8_crc32, whole_components

N_SHARDS = 24
NEAR_BITS = 3
# host, path prefix, verdict
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts, in uniformly random order."""
    docs = _documents(spark, folder).select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), utf8_crc32(F.col("text")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32"], N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text, and search near fingerprints for every 20th document.

    ``n_near``: other documents whose fingerprint differs in at most 3 bits; null where not searched.
    """
    compared = stored(
        fingerprints.compare_with_next(_documents(spark, folder)).withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited"),
        "compared")
    prints = stored(compared.groupBy("fp").agg(F.count("*").alias("n")), "distinct-fingerprints")
    searched = F.pmod("doc_id", F.lit(20)) == 0
    found = fingerprints.near_fingerprints(
        compared.where(searched).select("fp").distinct(), prints.select("fp"), NEAR_BITS)
    near = found.join(prints, "fp").groupBy(F.col("query").alias("fp")).agg((F.sum("n") - 1).alias("near"))

    def text_of(fp: str) -> Column:
        return F.lower(F.lpad(F.hex(fp), 16, "0"))

    return compared.join(near, "fp", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", text_of("fp").alias("fingerprint"),
        text_of("edited_fp").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        fingerprints.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
        F.when(searched, F.col("near")).alias("n_near"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, perplexity and verdict of every document."""
    judged = quality.judge_quality(_documents(spark, folder), carry=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in [*quality.COUNTS, "base_failed", "kept", "log_perplexity"]])


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page URL by the longest fitting rule; without one the page is allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in URL_RULES])))
    matched = url_filter.match_rules(pages, rules)
    return pages.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of every document."""
    pieces = token_counts.load_pieces(_tokenizer("piece_bpe_32k.model"))
    return _documents(spark, folder).select("doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_dedup.near_duplicate_groups(_documents(spark, folder), shingle_words=3, max_bits=NEAR_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the three quarters that are not held out."""
    docs = _documents(spark, folder).withColumn(
        "held_out", F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False)))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.accepted")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", html_extract.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    digests = bpe.encoding_digests(F.col("text"), _tokenizer("word_bpe_49k.json"))
    return _documents(spark, folder).select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 100th embedding, for each of its five best positives."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        whole_components(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten documents share, as a digest."""
    kept = line_dedup.drop_shared_lines(_documents(spark, folder).select("doc_id", "text"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 usable components, after ten rounds from centroids drawn by hash."""
    vectors = stored(
        spark.read.parquet(f"{folder}/embeddings.parquet").where(F.size("embedding") == 64)
        .select("vec_id", whole_components(F.col("embedding"), 1024).alias("vector")).where("vector is not null"), "vectors")
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = [row["vector"] for row in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(8).collect()]
    found = centroids.find_centroids(vectors, first, rounds=10)
    digests = F.lit([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()] or [""])
    return centroids.assign_clusters(vectors, found).withColumn("centroid_sha256", F.element_at(digests, F.col("cluster") + 1))
