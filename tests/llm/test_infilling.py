"""Fill-in-the-middle texts against plain slicing."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm.infilling import CodePoints, fill_in_middle, infilled_documents, restored


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_code_points_are_found_in_any_bytes():
    rng = np.random.default_rng(3)
    for size in (0, 1, 7, 8, 9, 500):
        texts = ["".join(rng.choice(list("aé漢😀\x00"), rng.integers(0, size + 1))) for _ in range(20)]
        data = "".join(texts).encode()
        points = CodePoints(np.frombuffer(data, dtype=np.uint8))
        begin = np.cumsum([0] + [len(t.encode()) for t in texts])
        assert (np.diff(points.before(begin)) == [len(t) for t in texts]).all()
        counts = np.array([rng.integers(0, len(t) + 1) for t in texts])
        found = points.after(begin[:-1], counts)
        assert found.tolist() == [b + len(t[:c].encode()) for b, t, c in zip(begin, texts, counts.tolist())]


def test_outputs_equal_plain_slicing(spark, odd_rows):
    extra = [(100 + i, t) for i, t in enumerate(["<P>", "a<M>b", "<<S", "P>x<", "é" * 40, "😀 漢字\r\n", "ab"] * 30)]
    rows = [r[:2] for r in odd_rows] + extra + extra[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("mine") for c in ("form", "output", "n_chars", "_key")})
    made = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    texts = dict(rows)
    assert sorted(r.doc_id for r in made) == sorted(r[0] for r in rows)
    for r in made:
        assert (r.n_chars, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.again == (texts[r.doc_id] or "")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_documents_are_restored(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in infilled_documents(spark, folder).collect():
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                                hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest())


def test_no_documents(spark, no_docs):
    assert fill_in_middle(no_docs).collect() == []
