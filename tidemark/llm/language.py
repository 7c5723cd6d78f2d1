"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter trigrams, of length one. Each language
has a few centroids, clustered from sample texts, as its texts need not look alike.
The nearest centroid by cosine names the language; a text too far from all of them
is rejected.
"""

from __future__ import annotations

import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, text_of

#: Trigrams are of bytes: letters A-Z lower-cased, anything beyond ASCII as it is, all else a space.
FOLD = bytes(b if b > 127 or chr(b) in string.ascii_lowercase else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Trigrams are hashed to so many dimensions.
DIMENSIONS = 4096
#: Texts per language that the model is fitted on, about.
SAMPLE = 400
CENTROIDS = 3
#: A centroid stands for at least this share of its language's texts. One for a few texts
#: with a wrong label would claim all texts of the language they are really in.
LEAST_SHARE = 0.02
#: A text is rejected when its cosine to the nearest centroid is below this, or more for longer texts.
LEAST_COSINE = 0.1
#: Texts come closer to all centroids as they grow, about with the root of how many trigrams they have.
#: The limit grows alike, from so many different trigrams on, and up to so many.
SHORT, LONG = 40, 1000
UNKNOWN = "und"


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each (hashed) trigram occurs, in runs with at least one letter."""
    folded = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8).astype(np.uint32)
    if len(folded) < 3:
        return np.zeros(DIMENSIONS)
    codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    codes = codes[folded[1:-1] != 32]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)


def has_letter(text: bytes) -> bool:
    return bool(text.translate(FOLD, b"\x00").strip()) and any(map(str.isalpha, text.decode(errors="replace")))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosine, started from vectors far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = unit_rows(np.stack([vectors[nearest == c].mean(axis=0) for c in used]))
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= LEAST_SHARE * len(vectors)]


class LanguageModel:
    """Inverse document frequencies, centroids, and the language of each."""

    def __init__(self, samples: list[tuple[str, np.ndarray]], centroids: int = CENTROIDS) -> None:
        by_language: dict[str, list[np.ndarray]] = defaultdict(list)
        for language, counts in samples:
            by_language[language].append(counts)
        self.languages: list[str] = []
        if not samples:
            return
        counts = np.stack([c for _, c in samples])
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
        parts = []
        for language, own in sorted(by_language.items()):
            parts.append(cluster(self.vectors(np.stack(own)), centroids))
            self.languages += [language] * len(parts[-1])
        self.centroids = np.concatenate(parts)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.idf)

    def predict(self, texts: list[bytes], least_cosine: float = LEAST_COSINE) -> list[tuple[str, float, bool]]:
        """The language and cosine of each text, and whether it is rejected."""
        if not texts or not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        counts = np.stack([trigram_counts(t) for t in texts])
        cosines = self.vectors(counts) @ self.centroids.T
        best, score = cosines.argmax(axis=1), cosines.max(axis=1).clip(0.0, 1.0)
        rejected = score < least_cosine * np.sqrt((counts > 0).sum(axis=1).clip(SHORT, LONG) / SHORT)
        return [
            (self.languages[b], float(s), bool(r)) if has_letter(text) else (UNKNOWN, 0.0, True)
            for text, b, s, r in zip(texts, best, score, rejected, strict=True)
        ]


def fit(docs: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from about ``sample`` texts of each language, picked by a hash of the text.

    Rows with a null text or language teach nothing. Only counts of the sample
    reach the driver, ``DIMENSIONS`` numbers a text.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, sample / n)))[F.col("language")]
    picked = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_counts(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())

    rows = picked.select("language", counts(F.col("text").cast("binary")).alias("counts")).collect()
    rows.sort(key=lambda r: (r["language"], bytes(r["counts"])))
    return LanguageModel([(r["language"], np.frombuffer(r["counts"], np.float32)) for r in rows], centroids)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", least_cosine: float = LEAST_COSINE, into: str = "language") -> DataFrame:
    """Add the language of every ``text`` as a struct column of ``name``, ``score`` and ``rejected``.

    The score is the cosine to the nearest centroid, 0 to 1. A text that is null or
    has no letter is ``und`` with score 0. Rejected are those, and texts whose score
    is below ``least_cosine``, or up to five times that for longer texts. Only the text
    is looked at.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(texts), 256):
            found += model.value.predict(texts[i : i + 256].to_pylist(), least_cosine)
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["name", "score", "rejected"])

    return docs.withColumn(into, predict(text_of(text).cast("binary")))
