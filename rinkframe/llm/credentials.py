"""Finding secrets in texts through a trigram index.

Each rule is a regular expression. The strings that every match must contain
give trigrams that every hit document must contain: a Boolean query, derived
from the expression itself. Postings list which documents hold which of these
trigrams; intersecting them leaves few documents for the expression to verify.
A rule without mandatory trigrams is run over every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from re import _constants as ops
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct strings a part of an expression may stand for before it counts as open.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """`group` of a match must have at least `length` characters, or the match is dropped.

    `screen` is an expression that every text with such a match satisfies, for
    rules that no trigram narrows down.
    """

    kind: str
    pattern: str
    group: int
    length: int
    screen: str | None = None


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+", 0, 24),
)


def _strings(item: tuple) -> set[str] | None:
    """All strings that one parsed item stands for, or None if they are too many to list."""
    op, value = item
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.SUBPATTERN:
        return _product(value[3])
    if op is ops.BRANCH:
        options = [_product(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if op is ops.MAX_REPEAT and value[1] == 1 and (once := _product(value[2])) is not None:
        return once | ({""} if value[0] == 0 else set())
    return None


def _product(items: syntax.SubPattern) -> set[str] | None:
    strings = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match's text holds whole.

    An empty list means that nothing is mandatory.
    """
    best: list[frozenset[str]] = []
    strings = {""}
    for item in [*syntax.parse(pattern), None]:
        more = _strings(item) if item else None
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        if min(map(len, strings)) >= 3:
            query = sorted({frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}, key=sorted)
            if not best or min(map(len, query)) > min(map(len, best)):
                best = query
        strings = {""}
    return best


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row (`trigram`, `row`) for each of `trigrams` that the lower-cased text holds."""
    wanted = F.array(*map(F.lit, trigrams))
    # The outer array makes each text lower-case once, not once for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram)))
    return docs.select("row", F.explode(held[0]).alias("trigram"))


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """`row` and, for each rule with mandatory trigrams, whether its query holds there."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if not queries:
        return None
    trigrams = sorted(set().union(*(part for query in queries.values() for part in query)))
    # At most one row for each document and trigram, so the sets stay small.
    held = trigram_postings(docs, trigrams).groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def holds(query: list[frozenset[str]]) -> Column:
        whole = [F.size(F.array_except(F.array(*map(F.lit, sorted(part))), F.col("held"))) == 0 for part in query]
        return F.array_contains(F.array(*whole), True)

    flags = {f"may_{kind}": holds(query) for kind, query in queries.items()}
    return held.select("row", *(flag.alias(name) for name, flag in flags.items())).where(" or ".join(flags))


def _spans(rule: Rule) -> Column:
    """Array of (start, end) of the rule's matches in `text`, in code points.

    The text between matches and the matches themselves take turns, so running
    lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    zipped = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int,part:int>>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.length(piece["part"]).alias("part"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(F.filter(zipped, lambda piece: piece["hit"].isNotNull()), start, step, lambda state: state["spans"])
    return F.filter(walked, lambda span: span["part"] >= rule.length)


def _named(order: int, kind: str, span: Column) -> Column:
    return F.struct(
        span["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), span["end"].alias("end")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(`doc_id`, `spans`) per row: structs of `start`, `kind_order`, `kind`, `end`, sorted.

    Matches of a rule are the leftmost that don't overlap; a null or empty text
    has none; repeated rows are searched each for itself.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.struct("doc_id", F.xxhash64("text").alias("digest"))
    )
    candidates = _candidates(rows, rules)
    if candidates is not None:
        flagged = candidates.withColumnRenamed("row", "candidate")
        rows = rows.join(flagged, rows["row"].eqNullSafe(flagged["candidate"]), "left")
    none = F.expr("cast(array() as array<struct<start:int,kind_order:int,kind:string,end:int>>)")
    found = []
    for order, rule in enumerate(rules):
        if f"may_{rule.kind}" in rows.columns:
            may = F.col(f"may_{rule.kind}")
        else:
            may = F.rlike("text", F.lit(rule.screen or rule.pattern))
        found.append(F.when(may, F.transform(_spans(rule), partial(_named, order, rule.kind))).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def spans_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans written as kind:start:end, joined by commas; only those of `kinds` if given."""
    chosen = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    written = F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(written, ",")
