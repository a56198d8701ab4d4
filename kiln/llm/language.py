"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product
of their vectors, each rotated by its place; a document is the sum over its runs, and
a language the sum over its documents. The language with the smallest angle wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import free_name, labelled_sample
from kiln.tables import read_table

DIMENSIONS = 1024
ROWS_PER_LANGUAGE = 3_000
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


class LetterSpace:
    """Vectors of letters, of three-letter runs and of texts. Vectors of runs are kept, ``most_runs`` at a time."""

    def __init__(self, dimensions: int = DIMENSIONS, most_runs: int = 20_000):
        self.dimensions, self.most_runs = dimensions, most_runs
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.runs = np.empty((0, dimensions), dtype=np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, self.dimensions, dtype=np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def run(self, run: int) -> np.ndarray:
        a, b, c = run >> 42, run >> 21 & 0x1FFFFF, run & 0x1FFFFF
        return np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)

    def _rows(self, runs: np.ndarray) -> np.ndarray:
        if len(self.rows) > self.most_runs:
            self.rows, self.runs = {}, self.runs[:0]
        new = [r for r in runs.tolist() if r not in self.rows]
        if new:
            self.runs = np.concatenate([self.runs, np.array([self.run(r) for r in new], dtype=np.float32)])
            self.rows |= {r: len(self.rows) + i for i, r in enumerate(new)}
        return np.array([self.rows[r] for r in runs.tolist()], dtype=np.int64)

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; all zeros for a text without letters."""
        runs, counts, owner = [], [], []
        for i, text in enumerate(texts):
            letters = NO_LETTERS.sub(" ", text.lower()).strip()
            if any(map(str.isalpha, letters)):  # fractions and circled numbers alone are no letters
                code = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
                found, n = np.unique(code[:-2] << 42 | code[1:-1] << 21 | code[2:], return_counts=True)
                runs.append(found)
                counts.append(n)
                owner.append(np.full(len(found), i))
        out = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        if runs:
            distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
            weights = np.zeros((len(texts), len(distinct)), dtype=np.float32)
            weights[np.concatenate(owner), place] = np.concatenate(counts)
            rows = self._rows(distinct)
            out = weights @ self.runs[rows]
            length = np.linalg.norm(out, axis=1, keepdims=True)
            out /= np.where(length > 0, length, 1)
        return out


def _groups(texts: pa.Array, size: int = 64) -> Iterator[list[str]]:
    for i in range(0, len(texts), size):
        yield [t or "" for t in texts.slice(i, size).to_pylist()]


def language_profiles(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, list[float]]:
    """One vector per value of ``lang``, the sum over up to ``rows_per_language`` of its documents.

    Rows without a language or a text teach nothing. Only the sums, one per language, reach the driver.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, sums = LetterSpace(), {}
        for batch in batches:
            langs = iter(batch["lang"].to_pylist())
            for texts in _groups(batch["text"]):
                for vector in space.vectors(texts):
                    lang = next(langs)
                    sums[lang] = sums.get(lang, 0) + vector
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(total)), pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())],
                names=["lang", "i", "value"])

    sample = labelled_sample(docs.filter(F.col("text").isNotNull()), "lang", "doc_id", rows_per_language)
    summed = sample.select("lang", "text").mapInArrow(bundle, "lang string, i int, value double") \
        .groupBy("lang", "i").agg(F.sum("value").alias("value")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "value")))["value"].alias("profile"))
    return {r["lang"]: r["profile"] for r in summed.collect()}


def predict_language(docs: DataFrame, profiles: dict[str, list[float]], lang: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """``docs`` with the new columns ``lang`` and ``score``, the cosine with that language's profile, at least 0.

    They take the place of columns with those names. A text that is null or has no letter is ``und`` with score 0, and so is every text when there is no profile.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], dtype=np.float32)
    if names:
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    kept = [c for c in docs.columns if c not in (lang, score)]
    schema = docs.select(kept).schema.add(lang, "string").add(score, "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = LetterSpace()
        for batch in batches:
            found, scores = [], []
            for texts in _groups(batch["text"]):
                vectors = space.vectors(texts)
                cosine = vectors @ matrix.T if names else np.zeros((len(texts), 0))
                for vector, row in zip(vectors, cosine):
                    known = names and vector.any()
                    found.append(names[int(row.argmax())] if known else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(row.max()))) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(found, pa.string()),
                                              pa.array(scores, pa.float64())], names=[*kept, lang, score])

    return docs.select(kept).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by a checksum of their id, that no profile learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; profiles are learned from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.filter(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), profiles) \
        .drop("text")


def keep_known_languages(docs: DataFrame, min_score: float = 0.35) -> DataFrame:
    """Documents whose text resembles one of the labelled languages, with the columns they came with.

    Without any labelled document nothing can be judged and all are kept.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    return predict_language(docs, profiles, lang, score).filter((F.col(lang) != UNKNOWN) & (F.col(score) >= min_score)) \
        .select(docs.columns)
