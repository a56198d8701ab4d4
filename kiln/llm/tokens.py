"""Byte-level BPE encoding and decoding with reuse of repeated text.

Texts are cut where a rolling hash of their characters says so, so equal passages
are cut alike wherever they stand. A task encodes each distinct chunk once; the
text around every join between chunks is encoded again, out to the nearest places
where tokens can't cross, which makes the ids those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of this tokenizer family: contractions, then letters, digits or signs with a leading blank.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single blank between two visible characters always starts a new token.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes and decodes texts exactly as the tokenizer file defines; ids are little-endian 32-bit bytes.

    Special tokens written out in a text become their ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(printable)]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def encode(self, text: str) -> bytes:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.bpe.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist()).decode("utf-8", errors="replace")


def content_cuts(text: str, window: int = 16, mean_length: int = 1024) -> list[int]:
    """Where to cut a text: after positions whose hash over the last ``window`` characters is a multiple of
    ``mean_length``, a power of two."""
    if len(text) <= window:
        return []
    h = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    h = (h + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    base, width = 0xD1342543DE82EF95, 1
    while width < window:  # each step doubles the number of characters under the hash
        h = h[width:] + h[:-width] * np.uint64(pow(base, width, 1 << 64))
        width *= 2
    h ^= h >> np.uint64(32)
    return (np.flatnonzero((h & np.uint64(mean_length - 1)) == 0) + window).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once, with exact joins."""

    def __init__(self, encoder: TextEncoder, most_bytes: int = 64 << 20):
        self.encoder, self.most_bytes = encoder, most_bytes
        self.known: dict[bytes, tuple[int, bytes, int]] = {}
        self.held = 0

    def _core(self, chunk: str) -> tuple[int, bytes, int]:
        """First and last safe cut of a chunk, with the ids of the text between them."""
        key = hashlib.blake2b(chunk.encode("utf-8"), digest_size=16).digest()
        if key not in self.known:
            first = SAFE_CUT.search(chunk)
            last = chunk.rfind(" ")
            while first and not SAFE_CUT.match(chunk, last):
                last = chunk.rfind(" ", 0, last)
            core = (first.start(), self.encoder.encode(chunk[first.start():last]), last) if first else (-1, b"", -1)
            if self.held > self.most_bytes:
                self.known.clear()
                self.held = 0
            self.known[key] = core
            self.held += len(core[1]) + 200
        return self.known[key]

    def encode(self, text: str) -> bytes:
        if self.encoder.special_text.search(text):
            return self.encoder.encode(text)  # a special token may lie across a cut
        out, pending, start = [], [], 0
        for end in [*content_cuts(text), len(text)]:
            chunk, start = text[start:end], end
            first, ids, last = self._core(chunk)
            if first < 0:
                pending.append(chunk)
                continue
            pending.append(chunk[:first])
            out += [self.encoder.encode("".join(pending)), ids]
            pending = [chunk[last:]]
        return b"".join([*out, self.encoder.encode("".join(pending))])


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids``, ``n_tokens`` and digests of the ids and of the decoded text.

    A null text is read as empty and has no tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        chunks = ChunkEncoder(encoder)
        decimal = [str(i) for i in range(encoder.bpe.n_vocab)]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = chunks.encode(text.as_py() or "")
                numbers = np.frombuffer(ids, dtype="<u4").tolist()
                listed = ",".join([decimal[i] for i in numbers])
                rows.append((doc_id, len(numbers), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) if rows else pa.RecordBatch.from_pylist(
                    [], pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                                   ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded back."""
    return tokenize(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir))
