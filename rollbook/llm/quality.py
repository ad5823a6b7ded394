"""Text quality: simple counts, and the perplexity of a modified Kneser-Ney model of byte n-grams within words.

Spark counts the n-grams of the whole corpus for each language and estimates their probabilities. The frequent ones
go to the executors as sorted arrays of n-gram codes, looked up by binary search; rare ones are joined. A document
whose perplexity leaves its language's band is rejected: above it the text is unlike the language, below it the text
repeats a few common strings.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import WordTable, stored

ORDER = 4
# at most this many n-grams, the most frequent, are sent to every executor; the others are joined, with equal results
MAX_SENT = 4_000_000
# band: this many interquartile ranges of log-perplexity beyond the quartiles of the language
BAND_WIDTH = 3.0
# the range between the quartiles counts as at least this much, so that many near copies of a text cannot close the band
LEAST_RANGE = 0.03
MIN_WORDS = 50
# texts whose words are held in memory together
TEXTS_AT_ONCE = 500
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
EDGE = 0x20  # a blank marks both ends of a word, which holds none
SYMBOL_BITS = 8
LANG_SHIFT = 32  # an n-gram's code holds its language above its symbols
LANG_BITS = -1 << LANG_SHIFT


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Repeated words are those inside a window of three words that occurs at least twice.
    """
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def word_grams(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams that end at each byte of each word and at its closing edge; and each word's share."""
    edge = bytes([EDGE])
    joined = np.frombuffer((edge * (order - 1)).join([b"", *(word + edge for word in words)]), dtype=np.uint8)
    codes = np.zeros(max(0, len(joined) - order + 1), dtype=np.int64)
    for at in range(order):
        codes = codes << SYMBOL_BITS | joined[at: at + len(codes)]
    # the places where an n-gram would begin inside one word and end in the edges before the next
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    starts = np.cumsum(sizes + order - 1) - sizes - order + 1
    inside = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return codes[inside], sizes


def passages(text: str) -> list[bytes]:
    """The text's words in runs of about 16, cut after words with certain hashes: an edit changes only the run it is in."""
    words = text.encode("utf-8", "replace").split()
    cuts = [0, *(at for at, word in enumerate(words, 1) if not crc32(word) & 15), len(words)]
    return [b" ".join(words[a:b]) for a, b in pairwise(cuts) if a < b]


def sketch(text: str) -> int:
    """The least hash of three words in a row: near copies of a text mostly have the same, other texts hardly ever."""
    words = text.encode("utf-8", "replace").split()
    hashes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    mixed = (hashes[:-2] * 3 + hashes[1:-1] * 5 + hashes[2:] * 7) * np.uint64(0x9E3779B97F4A7C15)
    return int(mixed.min(initial=np.uint64(1 << 64 - 1)) >> np.uint64(1))


def distinct_passages(docs: DataFrame, text_col: str, lang: Column) -> DataFrame:
    """(lang, text) of every different passage, so that copies and near copies of a text weigh no more than one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = defaultdict(set)
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(passages(text or ""))
            for lang, own in filter(lambda of: of[1], found.items()):
                yield pd.DataFrame({"lang": lang, "text": [passage.decode("utf-8") for passage in own]})

    return docs.select(lang.alias("lang"), F.col(text_col).alias("text")).mapInPandas(cut, "lang string, text string").distinct()


def gram_counts(docs: DataFrame, text_col: str, lang: Column) -> DataFrame:
    """(lang, gram, n) over all words of all different passages."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: dict[str | None, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                words[lang].update((text or "").encode("utf-8", "replace").split())
            for lang, counted in words.items():
                codes, sizes = word_grams(list(counted), ORDER)
                times = np.repeat(np.fromiter(counted.values(), dtype=np.int64, count=len(counted)), sizes)
                grams, place = np.unique(codes, return_inverse=True)
                yield pd.DataFrame({"lang": lang, "gram": grams,
                                    "n": np.bincount(place, weights=times, minlength=len(grams)).astype(np.int64)})

    return (
        distinct_passages(docs, text_col, lang)
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )


def _last_symbols(gram: Column, size: int) -> Column:
    return gram.bitwiseAND(LANG_BITS | (1 << SYMBOL_BITS * size) - 1)


def _context(gram: Column) -> Column:
    symbols = gram.bitwiseAND(~LANG_BITS)
    return F.shiftright(symbols, SYMBOL_BITS).bitwiseOR(gram.bitwiseAND(LANG_BITS))


def _discounted(n: Column, once: int, twice: int, thrice: int, more: int) -> Column:
    """What a count gives to unseen n-grams, from how many n-grams occur once, twice, three and four times."""
    share = once / max(once + 2 * twice, 1)
    one, two, many = (
        min(max(i - (i + 1) * share * b / a, 0.0), i) if a and b else i / 2
        for i, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, more)))
    return F.when(n == 1, one).when(n == 2, two).otherwise(many)


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """Add ``log_p`` to (gram, n): the modified Kneser-Ney estimate of the last symbol given those before.

    No group here has more than 256 rows, the symbols that may stand in one place, except for sums over partial sums.
    """
    gram, n = F.col("gram"), F.col("n")
    used = {order: grams.select("gram", "n", n.alias("raw"))}
    for size in range(order - 1, 0, -1):
        # a shorter n-gram counts by how many symbols precede it; at the start of a word only the edge can
        at_edge = F.shiftright(gram, SYMBOL_BITS * (size - 1)).bitwiseAND(0xFF) == EDGE
        shorter = used[size + 1].groupBy(_last_symbols(gram, size).alias("gram")).agg(
            F.count("*").alias("before"), F.sum("raw").alias("raw"))
        used[size] = stored(shorter.select(
            "gram", (F.when(at_edge, F.col("raw")).otherwise(F.col("before")) if size > 1 else F.col("before")).alias("n"),
            "raw"), "ngrams")
    found = None
    for size in range(1, order + 1):
        taken = _discounted(n, *used[size].agg(*[F.count_if(n == times) for times in (1, 2, 3, 4)]).first())
        alike = Window.partitionBy(_context(gram))
        level = used[size].select(
            "gram", "n", ((n - taken) / F.sum(n).over(alike)).alias("own"),
            (F.sum(taken).over(alike) / F.sum(n).over(alike)).alias("left"), _last_symbols(gram, size - 1).alias("end"))
        if found is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = level.join(found.select(F.col("gram").alias("end"), F.col("p").alias("shorter")), "end")
        found = level.select("gram", "n", F.expr("own + left * shorter").alias("p"))
    return found.select("gram", "n", F.ln("p").alias("log_p"))


@dataclass
class GramTable:
    """Sorted n-gram codes with their log-probabilities."""

    codes: np.ndarray
    log_p: np.ndarray
    languages: dict[str, int]
    tables: dict[int, WordTable] = field(default_factory=dict)

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Log-probabilities; NaN for n-grams that are not in the table."""
        if not len(self.codes):
            return np.full(len(codes), np.nan)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.log_p[at], np.nan)

    def _words(self, lang: int) -> WordTable:
        def score(words: list[bytes]) -> list[float]:
            if not words:
                return []
            codes, sizes = word_grams(words, ORDER)
            return np.add.reduceat(self.look_up(codes | lang << LANG_SHIFT), np.cumsum(sizes) - sizes).tolist()

        return self.tables.setdefault(lang, WordTable(score, 80_000))

    def measure(self, texts: list[str], lang: str) -> Iterator[tuple[int, float, list[int]]]:
        """Of each text: its symbols, their log-probability as far as the table knows it, and the other n-grams."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._measure(texts[at: at + TEXTS_AT_ONCE], lang)

    def _measure(self, texts: list[str], lang: str) -> Iterator[tuple[int, float, list[int]]]:
        split, code = [text.encode("utf-8", "replace").split() for text in texts], self.languages[lang]
        for words, scores in zip(split, self._words(code).of_texts(split), strict=True):
            total, rare = sum(scores), []
            if total != total:  # some word holds an n-gram that is not in the table
                codes, _ = word_grams([word for word, score in zip(words, scores) if score != score], ORDER)
                codes |= code << LANG_SHIFT
                log_p = self.look_up(codes)
                total = sum(score for score in scores if score == score) + float(np.nansum(log_p))
                rare = codes[np.isnan(log_p)].tolist()
            yield sum(map(len, words)) + len(words), total, rare

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": {}}


def fit_ngrams(docs: DataFrame, text_col: str, lang: Column) -> tuple[DataFrame, dict[str, int]]:
    """(gram, n, log_p) for every n-gram of all texts, and the number of each language in the codes."""
    counted = stored(gram_counts(docs, text_col, lang), "ngrams")
    names = sorted(r["lang"] for r in counted.select("lang").distinct().collect())
    number = F.array_position(F.lit(["", *names]), F.col("lang"))
    grams = stored(counted.select(F.shiftleft(number, LANG_SHIFT).bitwiseOR(F.col("gram")).alias("gram"), "n"), "ngrams")
    return stored(kneser_ney(grams), "ngrams"), {name: ["", *names].index(name) + 1 for name in names}


def most_frequent(grams: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """At most ``most`` n-grams, none less frequent than those left out; and whether that is all of them."""
    sizes = grams.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("grams")).collect()
    least, total = 64, 0
    for bits, here in sorted(map(tuple, sizes), reverse=True):
        total += here
        if total > most:
            return grams.where(F.length(F.bin("n")) >= least), False
        least = bits
    return grams, True


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all) and a struct column ``quality`` for every row.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, log_perplexity, base_failed and kept.
    ``base_failed``: fewer than 50 words, or over half the words inside repeated three-word windows. ``kept``: not
    failed, and the perplexity lies in the band of the row's language. Rows without a language form one of their
    own. Null texts have no words and fail. A column of ``docs`` named ``quality`` is replaced.

    The band reaches BAND_WIDTH times the range between the quartiles beyond them. A text counts once for
    the quartiles, with its copies and most near copies, and the range is at least LEAST_RANGE.
    """
    carry = [c for c in (carry or docs.columns) if c != "quality"]
    lang = F.coalesce(F.col(lang_col), F.lit(""))
    grams, languages = fit_ngrams(docs, text_col, lang)
    sent, complete = most_frequent(grams, MAX_SENT)
    table = sent.select("gram", "log_p").toArrow().sort_by("gram")
    model = docs.sparkSession.sparkContext.broadcast(
        GramTable(table["gram"].to_numpy(), table["log_p"].to_numpy(), languages))

    @F.pandas_udf("struct<lang: string, n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
                  "n_repeat_words: long, sketch: long, size: long, log_p: double, rare: array<long>>")
    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        out = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, index=texts.index)
        out.insert(0, "lang", langs)
        out["sketch"] = [sketch(t) for t in texts]
        scores = pd.Series([(0, 0.0, [])] * len(texts), index=texts.index, dtype=object)
        for lang, own in texts.groupby(langs):
            if lang in model.value.languages:
                for at, score in zip(own.index, model.value.measure(list(own), lang), strict=True):
                    scores.at[at] = score
        out["size"], out["log_p"], out["rare"] = zip(*scores) if len(scores) else ([], [], [])
        return out

    measured = docs.select(*carry, measure(F.col(text_col), lang).alias("quality"))
    measured = stored(measured.withColumn("quality", F.struct("quality.*", F.monotonically_increasing_id().alias("row"))), "quality")
    log_p = F.col("quality.log_p")
    if not complete:
        rest = (
            measured.select("quality.row", F.explode("quality.rare").alias("gram")).join(grams, "gram")
            .groupBy("row").agg(F.sum("log_p").alias("log_p"))
        )
        measured = measured.join(rest.select(F.struct("row", "log_p").alias("quality_rest")),
                                 F.col("quality.row") == F.col("quality_rest.row"), "left")
        log_p = log_p + F.coalesce("quality_rest.log_p", F.lit(0.0))
    # null for a text without words
    measured = measured.select(*carry, F.col("quality").withField(
        "log_perplexity", F.when(F.col("quality.size") > 0, -log_p / F.col("quality.size"))).alias("quality"))
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    value = F.col("quality.log_perplexity")
    distinct = measured.where(~failed).groupBy(q["lang"].alias("lang"), q["sketch"].alias("sketch")).agg(
        F.min(value).alias("value"))
    quartiles = {r["lang"]: r["q"] for r in distinct.groupBy("lang").agg(
        F.percentile_approx("value", [0.25, 0.75], 10_000).alias("q")).collect()}
    inside = F.lit(False)
    for lang_value, (low, high) in quartiles.items():
        margin = BAND_WIDTH * max(high - low, LEAST_RANGE)
        inside = F.when(q["lang"] == lang_value, value.between(low - margin, high + margin)).otherwise(inside)
    return measured.withColumn("quality", F.struct(
        *[q[c].alias(c) for c in [*COUNTS, "log_perplexity"]], failed.alias("base_failed"), (~failed & inside).alias("kept")))
