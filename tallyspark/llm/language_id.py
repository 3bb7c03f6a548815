"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and normalised. Each
language has a few centroids, found by clustering its sample texts, so that one language
may hold several kinds of text. The language of the centroid with the highest cosine wins.
A text much further from its centroid than sample texts of its length usually are is rejected.

Defined results for odd rows: a null text or one without a letter gets ``und``, score 0, and is
rejected; ties go to the language that sorts first; repeated rows get the same answer;
an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import keep_texts, per_text
from tallyspark.llm.words import slices

UNDETERMINED = "und"
TRIGRAM_DIMS = 4096
DIMS = TRIGRAM_DIMS + 256
#: Binary logarithms of the text lengths in bytes for which limits are learnt; those between are interpolated.
_KNOTS = np.arange(4, 15, 2)

#: Bytes that are not part of a word all count as a space; A-Z count as a-z.
_FOLD = np.full(256, 0x20, dtype=np.uint32)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def term_frequencies(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Damped counts of the byte trigrams and of the single bytes of each text, one row per text."""
    n = len(at) - 1
    folded = _FOLD[data]
    row = np.repeat(np.arange(n), np.diff(at))
    single = np.bincount(row * 256 + folded, minlength=n * 256).reshape(n, 256)
    single[:, 0x20] = 0
    if len(data) > 2:
        gram = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1]) * np.uint32(0x85EBCA77) + folded[2:]
        gram = (gram * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIGRAM_DIMS.bit_length() + 1)
        whole = row[:-2] == row[2:]  # not over the border between two texts
        triple = np.bincount((row[:-2] * TRIGRAM_DIMS + gram)[whole], minlength=n * TRIGRAM_DIMS).reshape(n, TRIGRAM_DIMS)
    else:
        triple = np.zeros((n, TRIGRAM_DIMS), dtype=np.int64)
    return np.sqrt(np.hstack([triple, single]).astype(np.float32))


def normalised(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    #: One row per centroid; ``owner`` is the index of its language.
    centroids: np.ndarray
    owner: np.ndarray
    #: The lowest accepted cosine of each centroid (row) by text length (column).
    reach: np.ndarray

    def _limits(self, nearest: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        place = ((np.log2(np.maximum(n_bytes, 1)) - _KNOTS[0]) / 2).clip(0, len(_KNOTS) - 1)
        below = place.astype(np.int64).clip(0, len(_KNOTS) - 2)
        low, high = self.reach[nearest, below], self.reach[nearest, below + 1]
        return low + (place - below) * (high - low)

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """``lang_pred``, ``score`` (cosine with the nearest centroid) and ``accepted`` of each text."""
        nearest, score, limit = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        for first, data, at in slices(texts):
            cosines = normalised(term_frequencies(data, at) * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            nearest[first : first + len(best)] = best
            score[first : first + len(best)] = cosines[np.arange(len(best)), best]
            limit[first : first + len(best)] = self._limits(best, np.diff(at))
        written = np.fromiter((has_letter(t.as_py()) for t in texts), dtype=bool, count=len(texts))
        score = np.where(written, score.clip(0, 1), 0)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        return {
            "lang_pred": names[np.where(written, self.owner[nearest], -1)],
            "score": score,
            "accepted": written & (score >= limit),
        }


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of spherical k-means; starts from vectors far from each other."""
    picked = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(picked) < min(k, len(vectors)):
        picked.append(int((vectors @ vectors[picked].T).max(axis=1).argmin()))
    centroids = vectors[picked]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = normalised(np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


def _lowest_usual(sizes: np.ndarray, cosines: np.ndarray, otherwise: np.ndarray, least: int) -> np.ndarray:
    """The lowest cosine to accept at each knot, where at least ``least`` texts are of about that length.

    It lies twice as far below the median as the lowest fiftieth begins, by ratio: poor texts of the language stay, and single
    odd ones do not move it.
    """
    limits = otherwise.copy()
    for k, knot in enumerate(_KNOTS):
        near = cosines[np.abs(sizes - knot) <= 1]
        if len(near) >= least:
            low, middle = np.quantile(near, [0.02, 0.5]).clip(1e-6)
            limits[k] = middle * (low / middle) ** 2
    return limits


def _filled(limits: np.ndarray) -> np.ndarray:
    """Knots without a limit get one from their neighbours."""
    known = ~np.isnan(limits)
    return np.interp(_KNOTS, _KNOTS[known], limits[known]) if known.any() else limits


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 2000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Learn the centroids from labelled rows.

    At most ``sample_texts`` whole texts are used, as many of each language, taken by a hash
    of their ids. If there are more languages than that, those with the most texts are learnt. Each text is reduced to a vector of fixed size on the
    executors, so the driver receives at most 34 kB a text, mostly a few: one vector of the whole and one of a beginning of varying length, which
    shows how near short texts come. Limits rest on the cosines of both with the centroid of the other texts.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    keys = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    most_texts = keys.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(sample_texts).collect()
    each = sample_texts // max(len(most_texts), 1)
    # A few more than wanted pass by their hash alone, so that no task has to rank all texts of a language.
    passed = [(r.lang, min(1.0, (each + 10 * each**0.5 + 20) / r.n)) for r in most_texts]
    passed = docs.sparkSession.createDataFrame(passed, "lang string, share double")
    near = keys.join(F.broadcast(passed), "lang").where(F.xxhash64("id") / 2.0**64 + 0.5 <= F.col("share"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = near.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= each).select("id", "lang").distinct()
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def vectors(batches):
        for batch in batches:
            for first, data, at in slices(batch.column(1)):
                rows = term_frequencies(data, at)
                ids = batch.column(0).slice(first, len(rows))
                texts = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                heads = [t[: 16 << zlib.crc32(t.tobytes()) % 8] for t in texts]
                head_at = np.concatenate([[0], np.cumsum([len(h) for h in heads])])
                parts = term_frequencies(np.concatenate(heads), head_at)
                columns = [pa.array([zlib.compress(r.tobytes(), 1) for r in v], pa.binary()) for v in (rows, parts)] + [pa.array(np.diff(x).astype(np.int64)) for x in (at, head_at)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["lang", "vector", "head", "n_bytes", "head_bytes"])

    # sample_texts rows at most, so they can go to every task
    sample = texts.join(F.broadcast(chosen), "id").select("lang", "text").mapInArrow(vectors, "lang string, vector binary, head binary, n_bytes long, head_bytes long").collect()
    if not sample:
        return LanguageModel([], np.ones(DIMS, np.float32), np.zeros((1, DIMS), np.float32), np.array([-1]), np.ones((1, len(_KNOTS))))
    sample.sort(key=lambda r: (r.lang, r.n_bytes, r.vector, r.head))
    weighted, heads = (np.empty((len(sample), DIMS), dtype=np.float32) for _ in range(2))
    for k, r in enumerate(sample):
        weighted[k], heads[k] = (np.frombuffer(zlib.decompress(v), dtype=np.float32) for v in (r.vector, r.head))
    labels = np.array([r.lang for r in sample])
    sizes = np.log2(np.maximum([(r.n_bytes, r.head_bytes) for r in sample], 1))
    idf = (np.log((1 + len(sample)) / (1 + np.count_nonzero(weighted, axis=0))) + 1).astype(np.float32)
    for vectors_of_all in (weighted, heads):  # in place: these are the largest arrays here
        vectors_of_all *= idf
        vectors_of_all /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors_of_all, vectors_of_all)), 1e-30)[:, None]
    languages = sorted(set(labels))
    centroids, owner, cosines, cluster = [], [], np.full((len(sample), 2), np.nan), np.zeros(len(sample), dtype=np.int64)
    for k, lang in enumerate(languages):
        of_lang = np.flatnonzero(labels == lang)
        found = _clusters(weighted[of_lang], centroids_per_language)
        nearest = (weighted[of_lang] @ found.T).argmax(axis=1)
        for c, centroid in enumerate(found):
            members = of_lang[nearest == c]
            cluster[members] = len(centroids)
            centroids.append(centroid)
            owner.append(k)
            if len(members) > 1:
                others = normalised(weighted[members].sum(axis=0) - weighted[members])
                cosines[members] = np.stack([(v[members] * others).sum(axis=1) for v in (weighted, heads)], axis=1)
    usable = ~np.isnan(cosines[:, 0])

    def limits(rows: np.ndarray, otherwise: np.ndarray, least: int) -> np.ndarray:
        return _lowest_usual(sizes[rows & usable].ravel(), cosines[rows & usable].ravel(), otherwise, least)

    overall = np.nan_to_num(_filled(limits(usable, np.full(len(_KNOTS), np.nan), 1)))
    by_language = [limits(labels == lang, overall, 10) for lang in languages]
    reach = [limits(cluster == c, by_language[k], 100) for c, k in enumerate(owner)]
    return LanguageModel(languages, idf, np.stack(centroids), np.array(owner), np.stack(reach))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` and ``accepted`` for each row, from its whole text alone."""
    return per_text(docs, id_col, text_col, "lang_pred string, score double, accepted boolean", model.identify)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is accepted as one of the model's languages, all columns unchanged."""
    return keep_texts(docs, text_col, lambda texts: model.identify(texts)["accepted"])
