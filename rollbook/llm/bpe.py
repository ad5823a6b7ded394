"""BPE encoding and decoding with segment trees over the ranks of adjacent pairs."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common import WordTable

NO_MERGE = np.int64(1) << 62
# words from this many symbols on are merged one by one, with trees of plain numbers
LONG_WORD = 1024
# splits lower-case ASCII text as the tokenizer file does; other text goes through the file's own splitter
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zA-Z]+|[0-9]|[^\sa-zA-Z0-9]+", re.ASCII)


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte) if byte in visible else chr(256 + hidden.index(byte)) for byte in range(256)]


class PairMerger:
    """Merges the symbols of many words at once, each word with a segment tree of its own."""

    def __init__(self, merges: list[tuple[int, int, int]], vocabulary_size: int):
        """``merges``: (left id, right id, merged id) by rank."""
        left, right, merged = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        self.end = vocabulary_size  # an id that no pair holds
        self.width = vocabulary_size + 1
        self.by_rank = merged
        self.rank = np.argsort(left * self.width + right, kind="stable")
        self.pairs = (left * self.width + right)[self.rank]
        self.rank_of = dict(zip(self.pairs.tolist(), self.rank.tolist()))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], -1)

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """Each word's symbols after merging its leftmost pair of lowest rank until none can be merged."""
        out: list[list[int]] = [*words]
        sizes = defaultdict(list)
        for i, word in enumerate(words):
            if len(word) >= LONG_WORD:
                out[i] = self._merge_long(word)
            elif len(word) > 1:
                sizes[1 << len(word).bit_length()].append(i)
        for size, members in sizes.items():
            for i, merged in zip(members, self._merge([words[i] for i in members], size), strict=True):
                out[i] = merged
        return out

    def _merge_long(self, word: list[int]) -> list[int]:
        """One word: each merge updates three leaves and the nodes above them."""
        symbols, size, none = [*word], 1 << (len(word) - 1).bit_length(), int(NO_MERGE)
        after, before = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]

        def leaf(at: int) -> int:
            if after[at] < 0:
                return none
            rank = self.rank_of.get(symbols[at] * self.width + symbols[after[at]])
            return none if rank is None else rank * size + at

        tree = [none] * size + [leaf(at) for at in range(len(word))] + [none] * (size - len(word))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(at: int, value: int) -> None:
            node = at + size
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value, node = value if value < other else other, node >> 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, at = divmod(tree[1], size)
            gone = after[at]
            symbols[at], symbols[gone] = int(self.by_rank[rank]), -1
            after[at] = after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            update(gone, none)
            update(at, leaf(at))
            if before[at] >= 0:
                update(before[at], leaf(before[at]))
        return [symbol for symbol in symbols if symbol >= 0]

    def _merge(self, words: list[list[int]], size: int) -> Iterator[list[int]]:
        """Words of fewer than ``size`` symbols, a power of two; the last place marks both ends of a word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        place = np.arange(size)
        alive = place < lengths[:, None]
        symbols = np.full((len(words), size), self.end)
        symbols[alive] = np.fromiter((s for word in words for s in word), dtype=np.int64, count=lengths.sum())
        after = np.where(place + 1 < lengths[:, None], place + 1, size - 1)
        before = np.broadcast_to(place - 1, after.shape) % size

        def leaf(word: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank, then place: the smallest is the leftmost pair of lowest rank."""
            rank = self._ranks(symbols[word, at], symbols[word, after[word, at]])
            return np.where(rank < 0, NO_MERGE, rank * size + at)

        tree = np.full((len(words), 2 * size), NO_MERGE)
        rows, places = np.nonzero(alive)
        tree[rows, size + places] = leaf(rows, places)
        half = size // 2
        while half:
            tree[:, half: 2 * half] = np.minimum(tree[:, 2 * half: 4 * half: 2], tree[:, 2 * half + 1: 4 * half: 2])
            half //= 2

        def update(word: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + size
            tree[word, node] = value
            for _ in range(size.bit_length() - 1):
                node = node >> 1
                tree[word, node] = np.minimum(tree[word, 2 * node], tree[word, 2 * node + 1])

        word = np.arange(len(words))
        while True:
            top = tree[word, 1]
            word, top = word[top < NO_MERGE], top[top < NO_MERGE]
            if not len(word):
                break
            at = top % size
            gone = after[word, at]
            behind, ahead = before[word, at], after[word, gone]
            symbols[word, at] = self.by_rank[top // size]
            alive[word, gone] = False
            after[word, at], before[word, ahead] = ahead, at
            update(word, gone, NO_MERGE)
            update(word, at, leaf(word, at))
            inner = behind < size - 1
            update(word[inner], behind[inner], leaf(word[inner], behind[inner]))
        flat, ends = symbols[alive].tolist(), np.cumsum(alive.sum(axis=1)).tolist()
        start = 0
        for end in ends:
            yield flat[start:end]
            start = end


class WordBpe:
    """A word-level BPE tokenizer read from its JSON file: text to ids and back."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, source = spec["model"], Tokenizer.from_file(tokenizer_file)
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merger = PairMerger([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs], max(self.tokens) + 1)
        self.around_special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.normalise, self.split = source.normalizer.normalize_str, source.pre_tokenizer.pre_tokenize_str
        self.byte_character = dict(enumerate(byte_characters()))
        self.chunks = WordTable(self._encode_chunks, 200_000)

    def _words(self, chunk: str | tuple[str]) -> list[str | tuple[str]]:
        """Words in the vocabulary's spelling; a special token stays as it is."""
        if isinstance(chunk, tuple):
            return [chunk]
        if chunk.isascii():
            return [word.translate(self.byte_character) for word in ASCII_WORDS.findall(chunk.lower())]
        return [word for word, _ in self.split(self.normalise(chunk))]

    def _encode_chunks(self, chunks: list[str | tuple[str]]) -> Iterator[tuple[str, str]]:
        split = [self._words(chunk) for chunk in chunks]
        distinct = [word for word in set().union(*split) if isinstance(word, str)]
        symbols = [[self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]] for word in distinct]
        encoded = {
            word: (" ".join(map(str, ids)), self.decode(ids))
            for word, ids in zip(distinct, self.merger.merge(symbols), strict=True)
        } | {(token,): (str(i), token) for token, i in self.special.items()}
        for words in split:
            done = [encoded[word] for word in words]
            yield " ".join([ids for ids, _ in done]), " ".join([text for _, text in done])

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, joined by blanks: this vocabulary has no decoder of its own."""
        return " ".join([self.tokens[i] for i in ids])

    def _chunks(self, text: str) -> list[str | tuple[str]]:
        """The text between white space, which no token holds; special tokens, each alone in a tuple.

        A special token counts only as it is spelt in the text, not after lower-casing.
        """
        out: list[str | tuple[str]] = []
        for part in self.around_special.split(text) if "<" in text else [text]:
            if part in self.special:
                out.append((part,))
            elif any(c in part for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, symbols to the tokenizer
                out += re.split(r"[^\S\x1c-\x1f]+", part)
            else:
                out += part.split()
        return out

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[str, str]]:
        """For each text its decimal ids joined by blanks, and the text they decode to."""
        for done in self.chunks.of_texts(map(self._chunks, texts)):
            done = [pair for pair in done if pair[0]]
            yield " ".join([ids for ids, _ in done]), " ".join([decoded for _, decoded in done])


@cache
def _load(tokenizer_file: str) -> WordBpe:
    """One tokenizer for each worker process, with the words it has met."""
    return WordBpe(tokenizer_file)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def encode_texts(text: Column, tokenizer_file: str) -> Column:
    """Struct (ids, decoded) of each text; null counts as empty, and an empty text has no ids."""

    @F.pandas_udf("struct<ids: string, decoded: string>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        done = _load(tokenizer_file).encode(t or "" for t in texts)
        return pd.DataFrame(list(done), columns=["ids", "decoded"])

    return encode(text)


def encoding_digests(text: Column, tokenizer_file: str) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) of each text's encoding and of what it decodes to.

    Null counts as empty. Texts of any length are encoded whole.
    """

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = [(ids.count(" ") + 1 if ids else 0, _sha256(ids), _sha256(decoded))
                for ids, decoded in _load(tokenizer_file).encode(t or "" for t in texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
