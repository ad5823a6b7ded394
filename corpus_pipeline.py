"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept. Stages run one after the other, each written as Parquet in the
shared checkpoint folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import language, near_dedup, packing, quality
from rollbook.llm.common import stored


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row`` beside what the stages read, so that no column can clash with those they add."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null texts and short ones are among them."""
    return quality.judge_quality(whole_rows(docs), carry=["row"]).where("quality.kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too far from every language.

    Languages are learnt from the documents that name theirs. If none does, there is nothing to judge by, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = whole_rows(docs).withColumn("found", language.identify(F.col("text"), model))
    return found.where("found.accepted").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    # ids may be missing or repeated, so rows get numbers, which have to be stored to stay the same
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    keyed = numbered.select(
        "row.text", F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number").alias("key"))
    groups = near_dedup.near_duplicate_groups(keyed, id_col="key", shingle_words=3, max_bits=3)
    firsts = groups.select("component_id.number").distinct()
    return numbered.join(firsts, "number", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; returns the last stage's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
