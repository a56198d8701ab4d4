"""Secret scans through an inverted index of trigrams.

From each rule's regular expression a Boolean query over trigrams is derived: what
any match must contain. Postings of those trigrams are gathered per document, the
queries decide which rules can match where, and only those are verified on the
whole text. A rule without mandatory trigrams is verified on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import let
from kiln.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``min_length`` characters or more are secrets of this kind."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    min_length: int = 1

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


# General rules, then published formats of well-known credentials.
GENERAL_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               ignore_case=True, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What every match of ``pattern`` contains, in lower case.

    The result is a conjunction of literal runs; each run lists its possible
    spellings, and a spelling is the set of its trigrams, all of them needed.
    Runs with a spelling under three characters say nothing and are left out.
    An empty list means that the pattern has no mandatory trigram.
    """
    most = 64  # spellings followed per run; a run with more ends there
    found: list[list[set[str]]] = []

    def close(run: set[str]) -> None:
        if run and all(len(s) >= 3 for s in run):
            found.append([{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)])

    def spellings(item) -> set[str] | None:
        op, value = item
        if op is sre.LITERAL:
            return {chr(value).lower()}
        if op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is sre.SUBPATTERN:
            return joined(value[3])
        if op is sre.BRANCH:
            parts = [joined(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if op is sre.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            inner = joined(value[2])
            return None if inner is None else inner | {""}
        return None

    def joined(items) -> set[str] | None:
        run = {""}
        for item in items:
            step = spellings(item)
            if step is None or len(run) * len(step) > most:
                return None
            run = {a + b for a, b in product(run, step)}
        return run

    run = {""}
    for item in sre_parser.parse(pattern):
        step = spellings(item)
        if step is None or len(run) * len(step) > most:
            close(run)
            run = step or {""}
        else:
            run = {a + b for a, b in product(run, step)}
    close(run)
    return found


def trigram_postings(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of the trigrams that some rule asks for."""
    wanted = sorted({t for r in rules for run in trigram_query(r.pattern) for s in run for t in s})
    if not wanted:
        return docs.select(F.lit(None).cast("string").alias("trigram"), "doc_id").limit(0)
    present = let(F.lower(F.coalesce("text", F.lit(""))), lambda low: F.filter(
        F.array(*[F.lit(t) for t in wanted]), lambda t: F.contains(low, t)))
    return docs.select(F.explode(present).alias("trigram"), "doc_id")


def candidate_rules(postings: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per document, the indexed rules whose trigram query its postings satisfy."""
    def holds(rule):
        query = trigram_query(rule.pattern)
        all_runs = F.lit(bool(query))
        for run in query:
            any_spelling = F.lit(False)
            for spelling in run:
                any_spelling = any_spelling | (
                    F.size(F.array_intersect("trigrams", F.lit(sorted(spelling)))) == len(spelling))
            all_runs = all_runs & any_spelling
        return F.when(all_runs, F.lit(rule.kind))

    per_doc = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    return per_doc.select("doc_id", F.array_compact(F.array(*[holds(r) for r in rules])).alias("rules")) \
        .filter(F.size("rules") > 0)


def running_totals(numbers: Column, block: int = 512) -> Column:
    """Running totals of an array, built block by block so that long arrays stay cheap."""
    def totals(values, start):
        return F.aggregate(values, F.array(start), lambda out, n: F.concat(out, F.array(F.element_at(out, -1) + n)))

    def from_blocks(blocks):
        starts = totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, n: s + n)), F.lit(0))
        return let(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.slice(
            totals(b, F.get(at, i)), 2, block))))

    count = F.ceil(F.size(numbers) / block).cast("int")
    return F.when(F.size(numbers) > 0, let(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(
        numbers, i * block + 1, block)), from_blocks)).otherwise(F.array().cast("array<int>"))


def secret_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Matches of a rule as ``(start, rank, end, kind)``: leftmost, non-overlapping, in code points."""
    def located(hits):
        gaps = F.split(text, rule.expression, -1)
        lengths = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.length(g) + F.length(h))
        spans = F.zip_with(running_totals(lengths), hits, lambda end, h: F.struct(
            (end - F.length(h)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), h.alias("hit")))
        value = (lambda s: F.regexp_extract(s["hit"], rule.expression, rule.group)) if rule.group else (lambda s: s["hit"])
        return F.transform(F.filter(spans, lambda s: F.length(value(s)) >= rule.min_length), lambda s: F.struct(
            s["start"], s["rank"], s["end"], F.lit(rule.kind).alias("kind")))

    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return let(F.regexp_extract_all(text, F.lit(rule.expression), F.lit(0)),
               lambda hits: F.when(F.size(hits) > 0, located(hits)).otherwise(nothing))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = GENERAL_RULES + FORMAT_RULES) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``secrets``, all spans ordered by start, then by rule.

    Null and empty texts have no spans. Rows with a null doc_id can't be looked
    up in the index and are scanned by every rule.
    """
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    docs = docs.select("doc_id", "text")
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    found = candidate_rules(trigram_postings(docs, indexed), indexed)
    joined = docs.join(found.hint("shuffle_hash"), "doc_id", "left")
    text = F.coalesce("text", F.lit(""))
    spans = [secret_spans(text, r, i) if r not in indexed else F.when(
        F.array_contains("rules", r.kind) | F.col("doc_id").isNull(), secret_spans(text, r, i)).otherwise(nothing)
        for i, r in enumerate(rules)]
    return joined.select("doc_id", F.sort_array(F.concat(*spans)).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the general kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    general = F.filter("secrets", lambda s: s["rank"] < len(GENERAL_RULES))
    return found.select("doc_id", *[count(r.kind) for r in GENERAL_RULES],
                        F.sha2(spans_text(general), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
