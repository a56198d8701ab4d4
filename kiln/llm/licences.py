"""Licence scans with a positional index of rare words.

Licence templates are indexed by their rarest words in the corpus, each with its place
in the template. Where a document has such a word, the template is laid over the text
at that place and compared word by word; its key phrase must be there in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import ascii_lower, let
from kiln.tables import read_table

LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that show a licence. ``key`` must be found exactly, ``least`` is the share of all words that must."""

    label: str
    text: str
    key: str | None = None
    least: float = 1.0

    @property
    def words(self) -> list[str]:
        return self.text.split()


# Phrases that name a licence, found wherever their words stand consecutively.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
# Opening words of common licence notices.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3", 0.6),
    Template("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2", 0.6),
    *(Template(f"gpl-{n}", f"under the terms of the {key} of the license", key, 0.8)
      for n in (3, 2) for either in ("either ", "")
      for key in [f"gnu general public license as published by the free software foundation {either}version {n}"]),
    Template("lgpl", "the gnu lesser general public license", "lesser general public license", 0.6),
    Template("agpl-3", "the gnu affero general public license", "affero general public license", 0.6),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license", 0.6),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "hereby granted free of charge", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms", 0.8),
    Template("cc-by", "creative commons attribution 4 0 international", "creative commons attribution", 0.6),
    Template("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication", 0.6),
)


def licence_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

    ``lower`` is faster and differs only in non-ASCII letters, which no template
    has; two of those become ASCII letters and are kept out of it.
    """
    text = F.coalesce(text, F.lit(""))
    odd = F.contains(text, F.lit("\u212a")) | F.contains(text, F.lit("\u0130"))
    return F.regexp_extract_all(F.when(odd, ascii_lower(text)).otherwise(F.lower(text)), F.lit(LICENCE_WORD), F.lit(0))


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all documents."""
    vocabulary = sorted({w for t in templates for w in t.words})
    present = F.array_intersect(licence_words(F.col("text")), F.lit(vocabulary))
    counted = docs.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}  # the empty word counts the documents
    return {w: log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def rare_word_index(templates: tuple[Template, ...], rarity: dict[str, float],
                    rarest: int = 2) -> dict[str, list[tuple[int, int]]]:
    """Postings ``word -> [(template, place)]`` of each template's rarest words.

    A template that must match whole needs one word only; others get
    ``rarest`` words of their key phrase, so one differing word can't hide them.
    """
    postings: dict[str, list[tuple[int, int]]] = {}
    for i, t in enumerate(templates):
        text, key = t.words, (t.key or t.text).split()
        start = next(p for p in range(len(text)) if text[p:p + len(key)] == key)
        places = sorted(range(start, start + len(key)), key=lambda p: (-rarity.get(text[p], 0.0), p))
        for place in places[:1 if t.least == 1 else rarest]:
            postings.setdefault(text[place], []).append((i, place))
    return postings


def template_matches(words: Column, rare: Column, number: int, template: Template,
                     places: list[tuple[str, int]]) -> Column:
    """Matches of one template, laid over the text where one of its indexed words stands at ``places``."""
    key = (template.key or template.text).split()
    shift = template.text[:template.text.index(" ".join(key))].count(" ")

    def start_of(word, place):
        return F.transform(F.filter(rare, lambda r: r["word"] == word), lambda r: r["at"] - place)

    def same(start, j, word):
        return F.coalesce(F.get(words, start + j) == word, F.lit(False))

    def has_key(start):
        holds = start >= 0
        for j, word in enumerate(key):
            holds = holds & same(start, shift + j, word)
        return holds

    def match(start):
        hits = [F.when(same(start, j, word), 1).otherwise(0) for j, word in enumerate(template.words)]
        return F.struct(F.lit(number).alias("template"), start.alias("start"),
                        (sum(hits[1:], hits[0]) / len(hits)).alias("share"))

    starts = F.array_distinct(F.concat(*[start_of(word, place) for word, place in places]))
    return F.filter(F.transform(F.filter(starts, has_key), match), lambda m: m["share"] >= template.least)


def licence_columns(text: Column, templates: tuple[Template, ...], rarity: dict[str, float]) -> Column:
    """A struct with ``n_words`` and ``found``: every template match as ``(template, start, share)``.

    ``share`` is the part of the template's words found in place. Null and empty texts have no words and no matches.
    """
    postings = rare_word_index(templates, rarity)
    places = [[(w, p) for w, at in postings.items() for j, p in at if j == i] for i in range(len(templates))]
    nothing = F.array().cast("array<struct<template:int,start:int,share:double>>")

    def scan(w):
        rare = F.filter(F.transform(w, lambda x, i: F.when(x.isin(*postings), F.struct(
            x.alias("word"), i.alias("at")))), lambda r: r.isNotNull())
        found = let(rare, lambda r: F.when(F.size(r) > 0, F.concat(
            *[template_matches(w, r, i, t, places[i]) for i, t in enumerate(templates)])).otherwise(nothing))
        return F.struct(F.size(w).cast("long").alias("n_words"), found.alias("found"))

    return let(licence_words(text), scan)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document: phrase places, labels, and how well the best match fits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    templates = PHRASES + NOTICES
    labels = F.lit([t.label for t in templates])
    scanned = docs.select("doc_id", licence_columns(F.col("text"), templates, word_rarity(docs, templates)).alias("s"))

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: F.get(labels, m["template"])))), ",")

    phrases = F.filter("s.found", lambda m: m["template"] < len(PHRASES))
    starts = F.transform(phrases, lambda m: m["start"])
    return scanned.select(
        "doc_id", F.col("s.n_words").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("s.found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("s.found", lambda m: m["share"])), F.lit(0.0)).alias("score"))
