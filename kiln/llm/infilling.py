"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

Cuts are counted in code points but made in UTF-8 bytes. The texts of an Arrow batch
are read eight bytes at a time as 64-bit words: arithmetic on a whole word marks the
bytes that end a code point, a running sum of the marks per word finds the word that
holds a cut, and the byte is found inside that word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class CodePoints:
    """Where the code points of a UTF-8 buffer end."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, dtype="<u8")
        words.view(np.uint8)[:len(data)] = data
        # A byte 10xxxxxx goes on with a code point; any other starts one, and the byte before it ends one.
        starts = ((words >> np.uint64(7)) & ~(words >> np.uint64(6)) & LOW) ^ LOW
        self.ends = starts >> np.uint64(8)
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position."""
        word, rest = byte >> 3, (byte & 7).astype(np.uint64)
        inside = self.ends[word] & ((np.uint64(1) << (rest * np.uint64(8))) - np.uint64(1))
        return self.upto[word] - np.bitwise_count(self.ends[word]) + np.bitwise_count(inside)

    def after(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The byte position after ``count`` code points from the byte ``start`` on."""
        rank = self.before(start) + count
        word = np.searchsorted(self.upto, rank)
        ends = self.ends[word]
        place = (rank - self.upto[word] + np.bitwise_count(ends)).astype(np.uint64)
        # Byte i of ends * LOW counts the marks up to byte i; its high bit stays where they reach the wanted one.
        reached = ((ends * LOW | HIGH) - place * LOW) & HIGH
        return np.where(count > 0, word * 8 + 9 - np.bitwise_count(reached), start)


def drawn_numbers(key: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's key only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(keys: pa.Array, texts: pa.Array, seed: int, plain_percent: int, suffix_first_percent: int) -> dict:
    """The columns of ``fill_in_middle`` for one batch."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2] or pa.py_buffer(b"")
    points = CodePoints(np.frombuffer(buffer, dtype=np.uint8))
    begin, end = offsets[:-1], offsets[1:]
    n = points.before(end) - points.before(begin)
    drawn = np.array([drawn_numbers(key, seed) for key in keys.to_pylist()], dtype=np.int64).reshape(-1, 4)
    marked = pc.match_substring_regex(texts, MARKERS).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent)
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    first, second = points.after(begin, cuts[:, 0]), points.after(begin, cuts[:, 1])
    suffix_first = drawn[:, 3] % 100 < suffix_first_percent
    data, outputs = memoryview(buffer), []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for a, b, c, d, whole, swap in zip(*(x.tolist() for x in (begin, first, second, end, plain, suffix_first))):
        if whole:
            outputs.append(bytes(data[a:d]))
        elif swap:
            outputs.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
        else:
            outputs.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
    return {"n_chars": pa.array(n), "form": pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))),
            "prefix_chars": pa.array(cuts[:, 0], mask=plain), "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string())}


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Each document's ``key`` with ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts are drawn from the key, so a document is cut alike on every run. The
    form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it is: for ``plain_percent`` of the documents, for empty
    and null texts, and for texts that hold a marker themselves. Repeated rows give
    repeated results. Other columns are not carried along, so none can clash.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rearranged(batch["_key"], batch["_text"], seed, plain_percent, suffix_first_percent)
            yield pa.RecordBatch.from_pydict({"_key": batch["_key"], **found})

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.mapInArrow(convert, f"_key {rows.schema['_key'].dataType.simpleString()}, n_chars long, form string, "
                                    "prefix_chars long, middle_chars long, output string").withColumnRenamed("_key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged output was made from."""
    part = F.split(output, MARKERS, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its cuts, and digests of the output and of the text restored from it."""
    def digest(text: Column) -> Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
