"""The filter audit against a plain recount, and tries against dictionaries. All texts are made up for these tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from kiln.llm import interactions
from kiln.llm.interactions import TextTrie, document_filter_audit, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(docs, labels):
    """Every row by running all orders over all documents."""
    first, good, toxic = {}, set(), set()
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, quality, is_toxic in labels:
        good |= {doc_id} if quality == 1 else set()
        toxic |= {doc_id} if is_toxic == 1 else set()
    fails = []
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        fails.append((doc_id, source or "", {name for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text),
            "E": doc_id > first[text]}.items() if bad}))
    rows, shapley = {}, Counter()
    for part in {p for _, p, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = {i: (d, f) for i, (d, p, f) in enumerate(fails) if p == part}
            everything = dict(left)
            for step, name in enumerate(order, 1):
                gone = {i for i, (_, f) in left.items() if name in f}
                redundant = sum(name in f for i, (_, f) in everything.items() if i not in left)
                left = {i: x for i, x in left.items() if i not in gone}
                shapley[part, name] += len(gone)
                rows[part, order, step] = (len(left), len(gone), redundant, sum(f == {name} for _, f in everything.values()),
                                           sum(everything[i][0] in good for i in gone),
                                           sum(everything[i][0] in toxic for i in gone))
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def by_key(df):
    rows = df.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_matches_recount(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert by_key(document_filter_audit(spark, folder)) == recount(docs, labels)


def test_hot_texts_and_shared_starts(spark, monkeypatch):
    """Half of the rows are one text, many others share their first 400 characters; memory holds few at a time."""
    monkeypatch.setattr(interactions, "RANGE_BYTES", 20_000)
    rng, start = random.Random(5), "the same start of many texts " * 14
    texts = ["a copied text"] * 300 + [start + str(rng.randrange(150)) for _ in range(250)]
    texts += ["", None, "é", "é漢", "a", "a" * 70_000] * 3
    rng.shuffle(texts)
    docs = [(i, t, rng.choice(["x", "y", None])) for i, t in enumerate(texts)]
    docs += docs[:5]
    labels = [(i, i % 2, i % 3) for i in range(0, len(texts), 2)] * 2
    found = filter_interactions(
        spark.createDataFrame([(*d, 1, "z") for d in docs], "doc_id long, text string, source string, mask int, part string")
        .repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert by_key(found) == recount(docs, labels)


def test_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(no_docs, labels).collect() == []


def test_tries_hold_the_smallest_id_of_each_text():
    rng = random.Random(2)
    rows = [("".join(rng.choices("ab", k=rng.randrange(9))).encode(), (i, 0)) for i in rng.sample(range(2000), 1500)]
    trie, want = TextTrie(), {}
    for text, found in rows:
        trie.insert(text, found)
        want[text] = min(found, want.get(text, found))
    assert dict(trie.items()) == want
