"""Corpus operators against brute force, exact round trips and the tokenizers libraries.

All texts here are made up for the tests.
"""

import math
import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm import (
    bpe, fingerprints, html_extract, language, near_dedup, packing, quality, sharding, token_counts, url_filter)

DOCS = "doc_id long, text string, lang string, fp long, quality string, id string"
WORDS = "the of and thing house river stone light under morning evening letter number simple".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def texts():
    base = [sentence(i, 60) for i in range(40)]
    return [
        None, "", " ", "\n\t", "x", "x", "ß é 😀", "a" * 5000, *base, base[0], base[0] + " end", base[0].upper(), sentence(99, 9000),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Null, empty, long and repeated texts, a null and a repeated id, and columns that clash with inner names."""
    rows = [(i, t, "en", 1, "q", "other") for i, t in enumerate(texts)]
    rows += [(None, "no id here", None, None, None, None), rows[-1]]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_hypergeometric_draws_follow_their_distribution():
    rng, n = random.Random(1), 20_000
    drawn = Counter(sharding.draw_hypergeometric(rng, 7, 9, 6) for _ in range(n))
    for k in range(7):
        expected = math.comb(7, k) * math.comb(9, 6 - k) / math.comb(16, 6)
        assert abs(drawn[k] / n - expected) < 0.015


def test_communication_matrix_keeps_both_margins():
    blocks, shards = [10, 0, 7, 1_000_000], [333_339, 333_339, 333_339]
    matrix = sharding.communication_matrix(blocks, shards, 3)
    assert [sum(row) for row in matrix] == blocks
    assert [sum(column) for column in zip(*matrix)] == shards


def test_shards_are_exact_and_gapless(docs, empty):
    keyed = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.lit(5).alias("slot"))
    rows = sharding.shuffle_into_shards(keyed, ["doc_id", "hash"], 5).collect()
    assert len(rows) == docs.count()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    assert sharding.shuffle_into_shards(empty.select("doc_id"), ["doc_id"], 5).count() == 0


def test_simhash_equals_a_direct_vote(docs):
    def direct(text):
        words = [w for w in (text or "").split() if w]
        hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words for _ in range(4 if len(w) > 3 else 1)]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    for row in fingerprints.with_simhash(docs.select("text"), "text", "print").distinct().collect():
        assert row["print"] % (1 << 64) == direct(row["text"])


def test_one_long_word_does_not_decide_the_fingerprint(spark):
    """Texts of short words that share only a long name."""
    rng = random.Random(3)
    rows = [(" ".join(["".join(rng.choices("abcdefgh", k=2)) for _ in range(60)] + ["example-site"]),) for _ in range(20)]
    prints = fingerprints.with_simhash(spark.createDataFrame(rows, "text string"), "text", "print")
    assert prints.select("print").distinct().count() == 20


def test_votes_of_very_many_terms_do_not_overflow(spark):
    text = " ".join(["river"] * 40_000 + ["stone"] * 30_000)
    rows = spark.createDataFrame([(text,), ("river",)], "text string")
    assert fingerprints.with_simhash(rows, "text", "print").select("print").distinct().count() == 1


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), n)) for v in list(values)[:20] for n in (1, 3, 4)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {(r["query"], r["fp"]): r["distance"] for r in fingerprints.near_fingerprints(prints, prints, 3).collect()}
    expected = {(a, b): d for a, b in product(signed, signed) if (d := ((a ^ b) % (1 << 64)).bit_count()) <= 3}
    assert found == expected


def test_edited_texts_take_the_next_beginning(spark, docs, empty):
    rows = spark.createDataFrame([(5, "abcdef"), (9, None), (7, "XY"), (None, "1234")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(rows).collect()}
    assert {i: r["edited"] for i, r in found.items()} == {5: "abcXY", 7: "X", 9: "", None: "12"}
    assert {i: r["next_fp"] for i, r in found.items()} == {5: found[7]["fp"], 7: found[9]["fp"], 9: found[5]["fp"], None: None}
    assert fingerprints.compare_with_next(docs).count() == docs.count()
    assert fingerprints.compare_with_next(empty).count() == 0


def test_masks_cover_every_choice_of_bits():
    masks = near_dedup.covering_masks(3)
    assert len(masks) == 15
    for bits in combinations(range(0, 64), 3):
        flipped = sum(1 << b for b in bits)
        assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize("most", [2, 256])
def test_near_duplicate_groups_equal_brute_force(docs, texts, monkeypatch, most):
    """Also when buckets count as full at once and values meet at centres."""
    monkeypatch.setattr(near_dedup, "MAX_COMPARED", most)
    rows = near_dedup.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = [(r["doc_id"], r["fp"]) for r in rows]
    assert all(fp == near_dedup.text_fingerprint(texts[i], 3) for i, fp in prints if i is not None)
    component = {i: i for i, _ in prints if i is not None}
    for _ in component:
        for (a, x), (b, y) in combinations([p for p in prints if p[0] is not None], 2):
            if ((x ^ y) % (1 << 64)).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == component


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in near_dedup.connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Also where ids are missing or repeated."""
    rows = [(None, sentence(1, 60)), (None, sentence(2, 60)), (None, sentence(2, 60)), (7, sentence(3, 60)), (7, sentence(3, 60)),
            (7, sentence(4, 60)), (9, sentence(5, 60)), (8, sentence(5, 60)), (None, sentence(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], rows[3], rows[5], rows[7]])


@pytest.mark.parametrize("sizes", [[10] * 7 + [5] * 3, [9, 7, 6, 6, 4, 3, 3, 2, 1], [1] * 25, [10], [], [6, 6, 6]])
def test_packing_plan_places_every_item_once(sizes):
    counts, space = Counter(sizes), Counter()
    placed = Counter()
    for size, first, n, sequence, each, offset in packing.plan_packing(counts, 10):
        for item in range(n):
            placed[size, first + item] += 1
            start = offset + item % each * size
            space.update((sequence + item // each, at) for at in range(start, start + size))
    assert set(placed) == {(s, i) for s, n in counts.items() for i in range(n)} and set(placed.values()) <= {1}
    assert all(n == 1 and at < 10 for (_, at), n in space.items())
    assert len({s for s, _ in space}) <= -(-sum(sizes) // 10) + 1


def test_packed_documents_hold_the_tokenizers_ids(docs, texts, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    rows = packing.pack_documents(docs, file, 2048).collect()
    lengths = Counter()
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        assert r["length"] == 2048 or r["piece"] == 0
    for i, text in enumerate(texts[:-1]):
        assert lengths[i] == len(encode(text or "", add_special_tokens=False).ids) + 1
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 2048
    assert packing.pack_documents(empty, file).count() == 0


ODD_TEXTS = [
    "<|ENDOFTEXT|> a <|EndOfText|>", "\u09fe\u0e39", "x\u0085y\x1cq É",
    "a  b\n c", " \n x", "<|endoftext|> x<|endoftext|>y", "ΑΣ ΣΑΣ İx", "it's we'll 123 x²", "\x1c a\x85b 　c", "a▁b ▁ ", "e\u0301 ́",
]


def test_byte_level_ids_equal_the_library(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    every = [t or "" for t in texts] + ODD_TEXTS
    for text, ids in zip(every, packing.token_bytes(every, file), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_word_bpe_encodes_and_decodes_as_the_library(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, every = Tokenizer.from_file(file), [t or "" for t in texts] + ODD_TEXTS
    for text, (ids, decoded) in zip(every, bpe.WordBpe(file).encode(every), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, expected))
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_long_words_merge_like_short_ones(tokenizer_dir, monkeypatch):
    """One by one with plain numbers, or many at once."""
    file, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(6)
    words = ["".join(rng.choices("abcdehinorst", k=k)) for k in (1, 2, 3, 64, 65, 900, 1023)]
    expected = list(bpe.WordBpe(file).encode(words))
    monkeypatch.setattr(bpe, "LONG_WORD", 2)
    assert list(bpe.WordBpe(file).encode(words)) == expected
    assert list(bpe.WordBpe(file).encode(["ab" * 100_000]))[0][0].count(" ") > 1000


def test_unigram_counts_equal_the_library(docs, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.load_pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    ties = (("▁", -1.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -3.0), ("bé", -5.0), ("aab", -6.0))
    for vocabulary in (pieces, ties):
        lowest = min(score for _, score in vocabulary)
        library = Tokenizer(models.Unigram([("<unk>", lowest), *vocabulary], unk_id=0))
        library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
        every = [*ODD_TEXTS, "aab abab", "zz abé é", "ba" * 50, ""]
        assert list(token_counts.text_token_counts(every, vocabulary)) == [len(library.encode(t).ids) for t in every]
    counted = docs.select("text", token_counts.token_count(F.col("text"), pieces).alias("n"))
    assert counted.where("n is null or (coalesce(text, '') = '') != (n = 0)").count() == 0


def test_quality_counts():
    text = "one two three four\none two three\n\n \nsame # line\nsame # line\n"
    assert quality.text_counts(text) == (13, 44, 2, 1, 12)
    assert quality.text_counts("") == (0, 0, 0, 0, 0)


def kneser_ney_by_definition(words, order):
    """Probability of a symbol after a context, straight from the formula, for words of single-byte letters."""
    seen = {order: Counter()}
    for word in words:
        padded = " " * (order - 1) + word + " "
        seen[order].update(padded[i: i + order] for i in range(len(word) + 1))
    raw = dict(seen)
    for size in range(order - 1, 0, -1):
        raw[size], seen[size] = Counter(), Counter(gram[1:] for gram in seen[size + 1])
        for gram, n in raw[size + 1].items():
            raw[size][gram[1:]] += n
        seen[size] = Counter({g: raw[size][g] if size > 1 and g[0] == " " else n for g, n in seen[size].items()})

    def probability(context, symbol):
        size = len(context) + 1
        shorter = probability(context[1:], symbol) if context else 1 / 256
        after = {gram[-1]: n for gram, n in seen[size].items() if gram[:-1] == context}
        if not after:
            return shorter
        times = Counter(seen[size].values())
        share = times[1] / max(times[1] + 2 * times[2], 1)
        discount = {i: min(max(i - (i + 1) * share * times[i + 1] / times[i], 0), i) if times[i] and times[i + 1] else i / 2
                    for i in (1, 2, 3)}
        left = sum(discount[min(n, 3)] for n in after.values())
        own = after[symbol] - discount[min(after[symbol], 3)] if symbol in after else 0
        return (own + left * shorter) / sum(after.values())

    return seen[order], probability


def test_kneser_ney_equals_its_definition(spark):
    words = ["river", "a", "rivers", "driver", "ar", "a", "drive", "rear", "a"]
    codes, sizes = quality.word_grams([w.encode() for w in words], 3)
    assert sizes.tolist() == [len(w) + 1 for w in words]
    seen, probability = kneser_ney_by_definition(words, 3)
    for context in ("  ", "ri", "zz", " a"):
        assert sum(probability(context, chr(c)) for c in range(256)) == pytest.approx(1)
    grams = spark.createDataFrame([(int(c) | 5 << 32,) for c in codes], "gram long").groupBy("gram").agg(F.count("*").alias("n"))
    found = {(r["gram"] & 0xFFFFFF).to_bytes(3, "big").decode(): r for r in quality.kneser_ney(grams, 3).collect()}
    assert {gram: r["n"] for gram, r in found.items()} == seen
    for gram, r in found.items():
        assert math.exp(r["log_p"]) == pytest.approx(probability(gram[:-1], gram[-1]))


def test_rare_ngrams_count_like_sent_ones(spark, docs, monkeypatch):
    def perplexities():
        judged = quality.judge_quality(docs.where("doc_id is not null"), carry=["doc_id"])
        return {r["doc_id"]: r["p"] for r in judged.select("doc_id", "quality.log_perplexity").toDF("doc_id", "p").collect()}

    whole = perplexities()
    assert whole[0] is None and whole[8] > 0
    for most in (60, 0):
        monkeypatch.setattr(quality, "MAX_SENT", most)
        assert perplexities() == pytest.approx(whole)


def test_quality_verdicts(spark, docs, empty):
    good = [(i, sentence(i, 80), "en", None, None, None) for i in range(200)]
    strange = (1000, " ".join("QX%02dZ|#" % (i % 97) for i in range(90)), "en", None, None, None)
    judged = {r["doc_id"]: r["quality"] for r in quality.judge_quality(
        spark.createDataFrame([*good, strange, (1001, None, None, None, None, None)], DOCS)).collect()}
    assert sum(judged[i]["kept"] for i in range(200)) >= 195
    assert not judged[1000]["kept"] and not judged[1000]["base_failed"]
    assert judged[1001]["base_failed"]
    assert quality.judge_quality(docs).count() == docs.count()
    assert quality.judge_quality(empty).count() == 0


def test_near_copies_count_as_one_text():
    """One word of 120 changed in each copy."""
    words = sentence(1, 120).split()
    copies = {quality.sketch(" ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(120)}
    assert len(copies) <= 20
    rng = random.Random(7)
    assert len({quality.sketch(" ".join(str(rng.randrange(5000)) for _ in range(120))) for _ in range(50)}) == 50
    assert quality.sketch("") == quality.sketch("two words")


@pytest.mark.parametrize("edited", [False, True])
def test_copies_do_not_narrow_the_perplexity_band(spark, edited):
    """Most rows of the language are copies, exact or with one word changed; they and the other texts are kept."""
    others = [(i, sentence(i, 80), "en", None, None, None) for i in range(60)]
    copied = sentence(1000, 80).split()
    copies = [
        (1000 + i, " ".join([*copied[:i % 80], f"{WORDS[i % 13]}{i}", *copied[i % 80 + 1:]] if edited else copied), "en", None, None, None)
        for i in range(300)]
    judged = quality.judge_quality(spark.createDataFrame([*others, *copies], DOCS)).where("quality.kept")
    assert judged.where("doc_id < 1000").count() >= 57
    assert judged.where("doc_id >= 1000").count() >= 285


def test_languages_are_told_apart(spark, empty):
    alphabets = {"aa": "abcde ", "bb": "stuvw ", "cc": "éßñüø "}
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(alphabets[lang], k=200)), lang) for i, lang in enumerate(list(alphabets) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 120"))
    found = table.where("doc_id >= 120").select("lang", language.identify(F.col("text"), model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang_pred"] for r in found) >= 0.95 * len(found)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)
    assert not model.predict("zqxj kyph mmm llrr zqqz")[2]
    assert language.fit_languages(empty).predict("text") == ("und", 0.0, False)


def test_a_language_of_copies_is_learnt(spark):
    """Twenty different texts, each a thousand times."""
    texts = [sentence(i, 30) for i in range(20)]
    table = spark.range(20_000).select(F.lit(texts)[(F.col("id") % 20).cast("int")].alias("text"), F.lit("en").alias("lang"))
    model = language.fit_languages(table)
    assert all(model.predict(text)[0] == "en" for text in texts)
    assert len(model.languages) == language.CENTROIDS_PER_LANGUAGE


PAGE = """<html><head><title>T</title><style>p{}</style><script>if (a<b) "</p>"</script></head><body class=page>
<nav><ul><li><a href="/a">Home</a><li><a href='/b'>More</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy now, buy cheap things.</div>
<article><h1>A   title &amp; more</h1><p>First <b>bold</b> text<br>of the page, long enough to count.<p>Second &lt;part&gt;, unclosed
</article><div id="comments"><p>I liked this long article very much indeed.</p></div><footer>&copy; someone</footer></body></html>"""


def test_main_text_of_a_page(spark):
    expected = "A title & more\nFirst bold text of the page, long enough to count.\nSecond <part>, unclosed"
    assert html_extract.main_text(PAGE) == expected
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), ("<nav>only</nav>",)], "html string")
    assert [r["t"] for r in rows.select(html_extract.extract_text(F.col("html")).alias("t")).collect()] == [
        expected, "", "", "", ""]


@pytest.mark.parametrize("wrapper", [
    '<body class="post has-sidebar"><div>', '<body><div class="content no-sidebar">', '<body class="header-fixed"><div id="sidebar-layout">'])
def test_names_of_wrappers_do_not_hide_the_article(wrapper):
    said = "The river rose in the night, and by morning the lower road was under water."
    page = (f'<html>{wrapper}<div class="sidebar"><p>{said} Read more about it here.</p></div><article><p>{said}</p></article>'
            f'<div id="comments"><article class="comment"><p>{said} I saw it.</p></article></div></div></body></html>')
    assert html_extract.main_text(page) == said


def test_a_short_paragraph_between_adverts_stays():
    said = "The river rose in the night, and by morning the lower road was under water. " * 8
    advert = '<div class="ad"><p>Buy now, buy cheap things.</p></div>'
    page = f"<body><div><p>{said}</p>{advert}<p>Nobody was hurt.</p>{advert}<p>{said}</p></div></body>"
    assert html_extract.main_text(page).split("\n") == [said.strip(), "Nobody was hurt.", said.strip()]


SAID = "The river rose in the night, and the lower road is shut."


@pytest.mark.parametrize("page, expected", [
    ('<article class="overflow-hidden"><p>{}</p></article>', "{}"),
    ('<div style="overflow:hidden"><article aria-hidden="false"><p>{}</p></article></div>', "{}"),
    ("<body><h1>News</h1><p>{}</p><p>{}</p></body>", "News\n{}\n{}"),
    ("<body><div>" + "<p>{}</p>" * 8 + "</div></body>", "\n".join(["{}"] * 8)),
    ("<article><p data-x=it's>{}</p></article>", "{}"),
    ('<article><p title="a"">{}</p></article>', "{}"),
    ('<article><section id="search"><p>{}</p></section></article>', "{}"),
    ('<article><div class="post-header"><h1>News</h1></div><p>{}</p></article>', "News\n{}"),
    ("<article><p>{}</p><ul><li><a href=x>A source</a></li><li><a href=y>Another source</a></li></ul></article>", "{}\nA source\nAnother source"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds. {}</p></article>", "So x=2 holds. {}"),
    ('<article><p>{}</p><p hidden>no</p><div style="display: none">no</div><p aria-hidden=true>no</p></article>', "{}"),
    ("<nav><a href=x>Home</a></nav><div><a href=1>One</a> <a href=2>Two</a></div>", "")])
def test_ordinary_pages_give_their_article(page, expected):
    assert html_extract.main_text(page.replace("{}", SAID)) == expected.replace("{}", SAID)


def test_a_very_long_page_is_read_whole():
    paragraphs = [f"{SAID} Part {i}." for i in range(20_000)]
    assert html_extract.main_text("<article><p>" + "<p>".join(paragraphs) + "</article>").split("\n") == paragraphs


def test_minimum_cut_equals_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return sum(-g if keep and g < 0 else g if not keep and g > 0 else 0 for g, keep in zip(gains, labels)) + sum(
                w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(cost, product([False, True], repeat=n)))
        assert cost(html_extract.minimum_cut(gains, edges)) == pytest.approx(best)


RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.a.net", "/", "allow"), ("org", "", "block")]


def test_url_rules_equal_a_scan_of_all_rules(spark):
    hosts = ["net", "a.net", "b.a.net", "c.b.a.net", "xa.net", "org", "q.org", "com", "", "n", "nett"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/xy", "/fr"]
    urls = spark.createDataFrame([*product(hosts, paths), ("net", "/"), (None, "/")], "host string, path string")
    rules = spark.createDataFrame([*RULES, RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    found = {(r["host"], r["path"]): (r["rule"], r["verdict"]) for r in url_filter.match_rules(urls, rules).collect()}
    expected = {}
    for host, path in product(hosts, paths):
        fitting = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        if fitting:
            expected[host, path] = max(fitting)[2:]
    assert found == expected
    assert url_filter.match_rules(urls.limit(0), rules).count() == 0


def test_hosts_and_paths(spark):
    rows = spark.createDataFrame(
        [("HTTP://Ex.Com/A?b#c",), ("x://h?q",), ("x://h#f/",), ("no scheme/",), (None,), ("a://b\n/c\nd://e",)], "url string")
    assert [tuple(r) for r in rows.select(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).collect()] == [
        ("ex.com", "/A"), ("h", ""), ("h", ""), ("", ""), ("", ""), ("b\n", "/c\nd://e")]
