"""Counting the tokens a unigram tokenizer makes, without building the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common import WordTable

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def load_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """The text pieces of a sentencepiece vocabulary with unigram scores.

    The vocabulary is ordered by frequency, so a piece's log-probability follows Zipf's law of its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return tuple((piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1))


@cache
def _counter(pieces: tuple[tuple[str, float], ...]) -> WordTable:
    vocabulary = ahocorasick.Automaton()
    for piece, score in pieces:
        if piece:
            vocabulary.add_word(piece, (len(piece), score))
    vocabulary.make_automaton()
    single = {piece for piece, _ in pieces if len(piece) == 1}
    unknown_score = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        """Pieces on the best path; of equal scores the one with the longest last piece wins, as in the tokenizer.

        A character that is no piece of its own may be unknown; neighbouring unknown characters are one piece.
        """
        best, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        unknown = [at for at, char in enumerate(word) if char not in single][::-1]  # next one last
        ends_unknown: set[int] = set()

        def skip_unknown(before: int) -> None:
            while unknown and unknown[-1] < before:
                at = unknown.pop()
                total = best[at] + unknown_score
                if total > best[at + 1]:
                    best[at + 1], counts[at + 1] = total, counts[at] + (at not in ends_unknown)
                    ends_unknown.add(at + 1)

        # the automaton reports matches by their end, longest first
        for end, (length, score) in vocabulary.iter(word):
            if unknown and unknown[-1] < end:
                skip_unknown(end)
            start = end + 1 - length
            total = best[start] + score
            if total > best[end + 1]:
                best[end + 1], counts[end + 1] = total, counts[start] + 1
        skip_unknown(len(word))
        return counts[-1]

    return WordTable(lambda words: map(count, words), 400_000)


def text_token_counts(texts: Iterable[str | None], pieces: tuple[tuple[str, float], ...]) -> Iterator[int]:
    """Tokens of each text: every blank starts a word, and no piece reaches over a word start."""

    def words(text: str | None) -> list[str]:
        if not text:
            return []
        return [WORD_START + word for word in text.replace(WORD_START, " ").removeprefix(" ").split(" ")]

    return map(sum, _counter(pieces).of_texts(map(words, texts)))


def token_count(text: Column, pieces: tuple[tuple[str, float], ...]) -> Column:
    """Number of unigram tokens of each text; null and empty texts have none.

    ``pieces`` are (piece, log-probability) pairs, a vocabulary of fixed size. The count equals what the
    tokenizer would return for the whole text, ties and unknown characters included.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_token_counts(texts, pieces)), dtype="int64")

    return count(text)
