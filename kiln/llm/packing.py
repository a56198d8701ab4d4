"""Packing of documents into token sequences with a steady mixture of sources.

Each source is a queue of tokens. Windows of many sequences are filled by deficit
round-robin: in every window a source is owed its share, gets the whole tokens it is
owed, and carries the rest to the next window. Since what a source has been given
before any window follows from its share alone, every document is placed on its
own and no task waits for another.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kiln.llm.tokens import TextEncoder, vocabulary_path
from kiln.session import new_work_dir
from kiln.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PIECES = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                              "offset")] + [("source", pa.string()), ("ids", pa.list_(pa.int32()))])


class Mixture:
    """Which tokens of each queue go to which window.

    ``totals`` holds the tokens of each source and ``weights`` the wanted
    proportions, by default those of the totals. When a queue runs empty, the
    others share its place in their proportions, until every token is placed.
    """

    def __init__(self, totals: dict[str, int], weights: dict[str, float] | None = None, window: int = 65_536):
        self.window = window
        self.order = {s: i for i, s in enumerate(sorted(totals))}
        left = [Fraction(totals[s]) for s in self.order]
        weight = [Fraction((weights or totals).get(s, 0)) for s in self.order]
        self.totals = [totals[s] for s in self.order]
        given, now = [Fraction(0)] * len(left), Fraction(0)
        self.begins, self.lines = [], []
        while any(left):
            active = [i for i, n in enumerate(left) if n and weight[i]] or [i for i, n in enumerate(left) if n]
            total = sum(weight[i] for i in active)
            share = [Fraction(0)] * len(left)
            for i in active:
                share[i] = weight[i] / total if total else Fraction(1, len(active))
            span = min(left[i] / share[i] for i in active)
            lines = [(g - s * now, s) for g, s in zip(given, share)]
            scale = lcm(*[f.denominator for line in lines for f in line])
            self.begins.append(now)
            self.lines.append((scale, [(int(a * scale), int(s * scale)) for a, s in lines]))
            now += span
            given = [g + s * span for g, s in zip(given, share)]
            left = [n - s * span for n, s in zip(left, share)]
        self.end = now
        self.known: dict[int, tuple[list[int], list[int]]] = {}

    def given(self, source: int, window: int) -> int:
        """Tokens that a source has placed before a window."""
        at = window * self.window
        if at >= self.end:
            return self.totals[source]
        scale, lines = self.lines[bisect_right(self.begins, at) - 1]
        a, s = lines[source]
        return (a + s * at) // scale

    def _starts(self, window: int) -> tuple[list[int], list[int]]:
        """For each source, where its part of a window starts in the packed stream, and its tokens before that."""
        if window not in self.known:
            if len(self.known) > 1000:
                self.known.clear()
            before = [self.given(s, window) for s in range(len(self.totals))]
            starts, at = [], sum(before)
            for s, n in enumerate(before):
                starts.append(at)
                at += self.given(s, window + 1) - n
            self.known[window] = starts, before
        return self.known[window]

    def places(self, source: str, position: int, length: int) -> Iterator[tuple[int, int]]:
        """``(packed position, length)`` of the runs that tokens ``position ..`` of a queue are placed in."""
        s, low, high = self.order[source], 0, int(self.end) // self.window + 1
        while low < high:  # the last window that starts at or before the position
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.given(s, middle) <= position else (low, middle - 1)
        while length:
            starts, before = self._starts(low)
            run = min(length, self.given(s, low + 1) - position)
            if run:
                yield starts[s] + position - before[s], run
            position, length, low = position + run, length - run, low + 1


def tokenized_queues(docs: DataFrame, path: str) -> DataFrame:
    """Documents as tokens, each with the number of tokens that its task saw before it from the same source."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = TextEncoder(path), {}
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") + end for t in batch["text"]]
            before = []
            for source, tokens in zip(batch["source"].to_pylist(), ids):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + len(tokens) // 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["part"], pa.array(before, pa.int64()),
                 pa.array([len(t) // 4 for t in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "before", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source"), F.lit("")).alias("source"),
                       F.spark_partition_id().alias("part"), "text") \
        .mapInArrow(encode, "doc_id long, source string, part int, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, path: str, weights: dict[str, float] | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
         window_sequences: int = 32, with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text, source) in sequences of ``sequence_tokens`` tokens.

    A piece is ``length`` tokens of a document from its token ``start`` on, at
    ``offset`` in sequence ``sequence_id``; ``ids`` holds them unless ``with_ids``
    is off. A sequence is its pieces' ids in order of offset.

    Every document is its ids and an end token; a null text is only that end token,
    and rows without a source share one queue. ``weights`` are the wanted token
    proportions by source. All sequences are full but the last. The number of
    sources must be moderate: their totals are held by every task. Other columns of
    ``docs`` are not carried along.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    tokenized_queues(docs, path).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("source", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")) \
        .write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    mixture = Mixture(totals, weights, window_sequences * sequence_tokens)

    schema = PIECES if with_ids else PIECES.remove(PIECES.get_field_index("ids"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, position, n, ids in zip(*[batch[c].to_pylist() for c in (
                    "doc_id", "source", "position", "n_tokens", "ids")]):
                start = 0
                for at, run in mixture.places(source, position, n):
                    while run:
                        sequence, offset = divmod(at, sequence_tokens)
                        length = min(run, sequence_tokens - offset)
                        piece = ids[4 * start:4 * (start + length)]
                        row = doc_id, start, length, zlib.crc32(piece), n, sequence, offset, source
                        rows.append((*row, np.frombuffer(piece, dtype="<i4")) if with_ids else row)
                        start, at, run = start + length, at + length, run - length
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return tokens.join(parts.select("source", "part", "base"), ["source", "part"]).select(
        "doc_id", "source", (F.col("base") + F.col("before")).alias("position"), "n_tokens", "ids").mapInArrow(
            cut, from_arrow_schema(schema))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences whose sources keep the proportions of the whole table."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir), with_ids=False)
