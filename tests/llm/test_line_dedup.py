"""Shared lines against a direct count; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from rollbook.llm import line_dedup


def test_line_table_gives_every_count_back():
    hashes = [xxhash.xxh3_128_digest(str(i).encode()) for i in range(5000)]
    counts = np.arange(5000) * 3 + 1
    table = line_dedup.LineTable.build(hashes, counts)
    again = line_dedup.LineTable.from_row(table.to_row())
    for found in (table, again):
        assert (found.look_up(hashes[::-1]) == counts[::-1]).all()
        assert not found.look_up([xxhash.xxh3_128_digest(b"no %d" % i) for i in range(5000)]).any()
    assert sorted(table.numbers[table.bits]) == list(range(5000))  # minimal: no gaps
    assert line_dedup.LineTable.build([], np.zeros(0)).look_up(hashes[:2]).tolist() == [0, 0]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def direct(texts, min_documents, min_chars):
    seen = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or seen[key(line)] < min_documents]
        yield len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("min_documents, min_chars, lines_per_shard, common_share", [(3, 1, 200_000, 1000), (4, 3, 5, 10), (3, 0, 5, 1000)])
def test_dropped_lines_equal_a_direct_count(spark, monkeypatch, min_documents, min_chars, lines_per_shard, common_share):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", lines_per_shard)
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common_share)
    rng = random.Random(1)
    lines = ["Home | Contact", " home | contact\t", " Home | Contact", "É", "é", "ß", "", "  ", "ab", "x\r", *map(str, range(30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 8))) for _ in range(40)]
    texts += [None, "", "\n", "All rights reserved", *[texts[0]] * 20, "\n".join(map(str, range(50_000))), "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    found = line_dedup.drop_shared_lines(docs, min_documents=min_documents, min_chars=min_chars).orderBy("doc_id").collect()
    assert [tuple(r["lines"]) for r in found] == list(direct(texts, min_documents, min_chars))
    assert {r["text_key"] for r in found} == {"kept"}


def test_no_documents(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "text string, lines int")).count() == 0
