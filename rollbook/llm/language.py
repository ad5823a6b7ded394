"""Language identification by nearest centroid over TF-IDF weighted byte trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 3
# a text is rejected when its similarity is under this share of the least similar learning texts' (first percentile)
REJECTED_SHARE = 0.5


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte trigrams of a lower-cased text; runs of white space count as one blank."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").split()) + b" ", dtype=np.uint8)
    if len(data) < 3:
        return np.zeros(DIMENSIONS, dtype=np.float32)
    codes = data.astype(np.uint32)
    hashed = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(hashed, minlength=DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; the first centroids are spread out, each the vector least like the ones before."""
    centroids = [_unit(vectors.mean(axis=0))]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[(vectors @ np.array(centroids).T).max(axis=1).argmin()])
    centroids = np.array(centroids)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([
            _unit(vectors[nearest == i].mean(axis=0)) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, trigram weights, and the similarity below which a language is rejected."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine similarity from 0 to 1, accepted); texts without a letter are undetermined."""
        if not text or not len(self.languages) or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        similarity = self.centroids @ _weigh(trigram_counts(text), self.idf)
        best = int(similarity.argmax())
        score = float(min(max(similarity[best], 0.0), 1.0))
        return self.languages[best], score, bool(score >= self.floors[best])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from rows with a language and a text.

    About SAMPLE_PER_LANGUAGE different texts of each language are used, or all if it has no more, chosen by a hash
    of the text; that bounds what reaches the driver. Without such rows every prediction is undetermined.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    different = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), (), np.zeros(0))

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_counts(t).astype("<f4").tobytes() for t in texts])

    share = F.lit(None).cast("double")
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    drawn = F.xxhash64("text") / float(1 << 63) <= 2 * share - 1  # hashes spread evenly from -1 to 1
    # equal texts are drawn together, so each counts once
    sample = rows.where(drawn).dropDuplicates(["lang", "text"]).select("lang", counts("text").alias("counts")).toPandas()
    vectors = np.array([np.frombuffer(v, "<f4") for v in sample["counts"]]).reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + np.float32(1)
    centroids, languages, floors = [], [], []
    for lang in sorted(set(sample["lang"])):
        own = _weigh(vectors[(sample["lang"] == lang).to_numpy()], idf)
        found = _cluster(own, CENTROIDS_PER_LANGUAGE)
        floor = REJECTED_SHARE * np.quantile((own @ found.T).max(axis=1), 0.01)
        centroids += list(found)
        languages += [lang] * len(found)
        floors += [floor] * len(found)
    return LanguageModel(idf, np.array(centroids, dtype=np.float32), tuple(languages), np.array(floors))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, accepted) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted. Any other text gets the
    language of the nearest centroid (ties: the first by name) and is accepted unless it is too far from it.
    """

    @F.pandas_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    # evaluated once, also where a filter follows
    return predict.asNondeterministic()(text)
