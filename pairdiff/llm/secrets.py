"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's pattern yields a Boolean query over trigrams.  One pass over the
texts writes postings for the trigrams that the rules ask for; intersecting
them per document gives the few rules that can match it, and only those run.
A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.llm.trigram_queries import required_trigrams


class Rule(NamedTuple):
    """A kind of secret: a pattern, and how many characters one of its groups needs."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# What may stand between the lines of a key: white space, also escaped, and marks of quotes, comments and code.
_GAP = r"""(?:\\+[nrt]?|[\s"'`+,;.>|#*/]|-(?!-))*+"""
_KEY_END = _GAP + r"-{5,}+END [A-Z ]*PRIVATE KEY-----"
_LINE_END = r"""(?=[\x20\t"'`+,;|*]*+(?:[\r\n\\]|-----|\Z))"""
#: A key with its header, fields such as DEK-Info, base64 lines and END line.  Without an END line it ends with
#: the base64 text: long runs, then at most one short line
#: before any blank one.  Repetition is possessive, so long keys need no stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*+[A-Za-z0-9,-]++)*+"
    rf"(?:(?:{_GAP}(?:[A-Za-z0-9+/=]{{20,}}+|[A-Za-z0-9+/=]++{_LINE_END}))*+{_KEY_END}"
    rf"|(?:{_GAP}[A-Za-z0-9+/=]{{20,}}+)++(?:(?!\s*?\n\s*?\n){_GAP}[A-Za-z0-9+/=]++{_LINE_END})?+)?+"
)

BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Runs of fewer than 24 digits would be dropped anyway.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(doc_id, trigram) for each of ``trigrams`` that the lower-cased text holds."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): which of the rules with mandatory trigrams can match a document."""
    queries = [(r.kind, k, t, len(q)) for r in rules for k, q in enumerate(required_trigrams(r.pattern)) for t in sorted(q)]
    spark = docs.sparkSession
    asked = spark.createDataFrame(queries, "kind string, alternative int, trigram string, needed int")
    return (
        trigram_postings(docs, sorted({q[2] for q in queries}))
        .distinct()
        .join(F.broadcast(asked), "trigram")
        .groupBy("doc_id", "kind", "alternative", "needed")
        .agg(F.count("*").alias("held"))
        .where("held = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """``values`` cut into about as many blocks as each of them has values."""
    length = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), length)
    return F.transform(starts, lambda k: F.slice(values, k + 1, length))


def _before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number, the ``merge`` of 0 and all numbers before it.

    An array can't grow in place, so each block is merged on its own and
    starts from the merge of the blocks before it.
    """

    def scan(numbers: Column, start: Column) -> Column:
        grown = F.aggregate(numbers, F.array(start), lambda seen, x: F.concat(seen, F.array(merge(F.element_at(seen, -1), x))))
        return F.slice(grown, F.lit(1), F.size(numbers))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), merge))
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return _let(values, lambda v: _let(_blocks(v), scan_blocks))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """(start, rank, end) of the rule's matches in code points, end exclusive.

    Splitting at the pattern gives the text between the matches, so the
    lengths of both, added up, give the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("between"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    lengths = F.transform(
        found, lambda x: F.struct(*[F.coalesce(F.length(x[c]), F.lit(0)).alias(c) for c in ("between", "whole", "part")])
    )

    def span(x: Column, at: Column) -> Column:
        start = at + x["between"]
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["whole"]).alias("end"))
        return F.when(x["part"] >= rule.least, place)

    def places(x: Column) -> Column:
        steps = F.transform(x, lambda m: m["between"] + m["whole"])
        return F.array_compact(F.zip_with(x, _before(steps, lambda a, b: a + b), span))

    return _let(lengths, places)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``secrets``: its spans (start, rank, end), by start, then rule.

    ``rank`` is the rule's place in ``rules``.  Spans of one rule don't
    overlap; those of different rules may.  A null or empty text has none.
    Rows may repeat, and rows that share a doc_id share candidate rules, which
    never changes a row's own matches.  Other columns may have any name; one
    called ``secrets`` is replaced.
    """
    kinds = candidate_rules(docs, rules).select(F.struct("doc_id").alias("id"), "kinds")
    # The rows travel as structs, so that their columns may have any name.
    rows = docs.drop("secrets").select(F.struct("doc_id").alias("id"), F.struct("*").alias("row"))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(F.col("row")["text"], rule, rank)
        if required_trigrams(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        found.append(F.coalesce(spans, F.expr("array_repeat(struct(0 AS start, 0 AS rank, 0 AS end), 0)")))
    return rows.join(kinds, "id", "left").select("row.*", F.array_sort(F.concat(*found)).alias("secrets"))


def _cut(text: Column, pieces: Column) -> Column:
    """The parts (from, to) of ``text``, in order.  Finding a place means counting from the start, so whole blocks are cut first."""

    def of_block(block: Column) -> Column:
        first = block[0]["from"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        return _let(part, lambda t: F.transform(block, lambda p: F.substring(t, p["from"] - first + 1, p["to"] - p["from"])))

    return F.flatten(F.transform(_blocks(pieces), of_block))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that the spans, sorted by start, cover replaced by ``mark``."""

    def piece(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from"), end.alias("to"))

    reached = _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    between = F.filter(F.zip_with(spans, reached, lambda s, at: piece(at, s["start"])), lambda p: p["from"] <= p["to"])
    rest = piece(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
    kept = _let(F.concat(between, F.array(rest)), lambda pieces: _cut(text, pieces))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(kept, mark))


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)

    def of(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[of(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
