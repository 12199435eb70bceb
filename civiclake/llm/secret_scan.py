"""Secret scan: credentials in texts, found through a trigram index.

Each rule is a regular expression.  From it follows a Boolean query over
trigrams that every match must contain, such as ``tok AND oke AND ken OR ...``.
Intersecting the lists of the texts that hold these trigrams leaves the
candidates on which the expression is run.  A rule whose matches need no
certain trigram is run on every text.

Everything runs as DataFrame expressions; only the queries are derived in
Python, once per rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.staging import join_counted, stage
from civiclake.sources.tables import read_source


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds whose counts and digest are reported.  They are common forms, not those of one provider.
COMMON_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Public forms of provider tokens, private keys and passwords in URLs.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = COMMON_RULES + PROVIDER_RULES

#: Strings that a part of an expression may stand for before it counts as open.
MOST_STRINGS = 32
#: Matches whose lengths are added up together.
BLOCK = 256

Query = frozenset[frozenset[str]]
#: The query that every text meets.  A query is met when all trigrams of one of its sets occur.
ANY: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x in a for y in b)


def _either(queries: list[Query]) -> Query:
    found = frozenset().union(*queries)
    return frozenset(clause for clause in found if not any(other < clause for other in found))


def _trigrams(strings: set[str]) -> Query:
    return _either([frozenset([frozenset(s[i : i + 3] for i in range(len(s) - 2))]) for s in strings])


def _of_item(op, value) -> tuple[set[str] | None, Query]:
    """(every string that a part matches, in lower case, or None if there are too many; the query of its matches)."""
    if op is ops.LITERAL:
        return {chr(value).lower()}, ANY
    if op is ops.AT:
        return {""}, ANY
    if op is ops.IN and all(kind in (ops.LITERAL, ops.RANGE) for kind, _ in value):
        spans = [(v, v) if kind is ops.LITERAL else v for kind, v in value]
        if sum(b - a + 1 for a, b in spans) <= MOST_STRINGS:
            return {chr(c).lower() for a, b in spans for c in range(a, b + 1)}, ANY
    if op is ops.SUBPATTERN:
        return _of_sequence(value[3])
    if op is ops.BRANCH:
        parts = [_of_sequence(part) for part in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), ANY
        return None, _either([query if strings is None else _trigrams(strings) for strings, query in parts])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        strings, query = _of_sequence(value[2])
        if value[:2] == (0, 1) and strings is not None:
            return strings | {""}, ANY
        if value[0] > 0:
            return None, query if strings is None else _trigrams(strings)
    return None, ANY


def _of_sequence(items) -> tuple[set[str] | None, Query]:
    strings, query, closed = {""}, ANY, True
    for op, value in items:
        added, needed = _of_item(op, value)
        query = _both(query, needed)
        if added is not None and len(strings) * len(added) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in added}
        else:
            query, closed = _both(query, _trigrams(strings)), False
            strings = added or {""}
    return (strings, ANY) if closed else (None, _both(query, _trigrams(strings)))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of an expression contains: all of at least one of the sets."""
    strings, query = _of_sequence(parser.parse(pattern))
    return query if strings is None else _trigrams(strings)


def index_trigrams(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted lists of some trigrams over (key, text): trigram, key; stored in the order of the trigrams."""
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    lists = low.select(F.explode(held).alias("trigram"), "key")
    return stage(lists.sortWithinPartitions("trigram", "key"), "trigram-index")


def candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """The texts that meet the queries: key, rules (one bit per number of a query)."""
    uses: dict[str, list[Column]] = {}
    for number, query in queries.items():
        for clause, trigrams in enumerate(sorted(map(sorted, query))):
            for place, trigram in enumerate(trigrams):
                use = {"rule": number, "clause": clause, "held": 1 << place, "needed": (1 << len(trigrams)) - 1}
                uses.setdefault(trigram, []).append(F.struct(*[F.lit(v).cast("long").alias(k) for k, v in use.items()]))
    asked = F.create_map(*[c for trigram, structs in uses.items() for c in (F.lit(trigram), F.array(*structs))])
    met = index.select("key", F.inline(asked[F.col("trigram")])).groupBy("key", "rule", "clause", "needed").agg(F.bit_or("held").alias("held")).where("held = needed")
    return met.groupBy("key").agg(F.bit_or(F.expr("shiftleft(1L, CAST(rule AS INT))")).alias("rules"))


def _running_totals(lengths: Column) -> Column:
    """The sums of the first 1, 2, ... elements; added up in blocks, as every step copies its array."""

    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(lengths, start, BLOCK))
    before = totals(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, offset: F.transform(F.slice(totals(block), 2, BLOCK), lambda v: v + offset)))


_SPAN = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _spans(number: int, rule: Rule) -> Column:
    """Places of a rule's matches (column ``m<number>``) in ``text``: what lies between them is as long as the pieces of a split."""
    pattern, found = F.lit(rule.pattern), F.col(f"m{number}")
    pieces = F.slice(F.split("text", pattern, -1), 1, F.size(found))
    ends = _running_totals(F.zip_with(pieces, found, lambda piece, match: F.length(piece) + F.length(match)))
    judged = found if rule.group == 0 else F.regexp_extract_all("text", pattern, F.lit(rule.group))
    rows = F.arrays_zip(found.alias("match"), ends.alias("end"), judged.alias("judged"))
    long_enough = F.filter(rows, lambda row: F.length(row["judged"]) >= rule.least)
    spans = F.transform(long_enough, lambda row: F.struct((row["end"] - F.length(row["match"])).alias("start"), F.lit(number).alias("rule"), row["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    worth = F.exists(found, lambda match: F.length(match) >= rule.least)
    return F.when(worth, spans).otherwise(F.array()).cast(_SPAN)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: doc_id, secrets (start, rule, end, kind), in order of start and rule.

    Places are code points of the text, the end is exclusive.  Matches of one
    rule do not overlap; those of several rules may.  A null text has no
    secrets; repeated rows get equal results; other columns are ignored, and an
    empty table gives an empty result.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    queries = {number: query for number, rule in enumerate(rules) if (query := trigram_query(rule.pattern)) != ANY}
    if queries:
        trigrams = sorted({t for query in queries.values() for clause in query for t in clause})
        asked = stage(candidates(index_trigrams(texts, trigrams), queries), "secret-candidates")
        texts = join_counted(texts, asked, "key")
    none = F.array().cast("array<string>")

    def matches(number: int, rule: Rule) -> Column:
        found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        return found if number not in queries else F.when(F.getbit("rules", F.lit(number)) == 1, found).otherwise(none)

    matched = texts.select("doc_id", "text", *[matches(*own).alias(f"m{own[0]}") for own in enumerate(rules)])
    spans = F.concat(*[_spans(*own) for own in enumerate(rules)])
    return matched.select("doc_id", F.array_sort(spans).alias("secrets"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of the corpus: counts and digest of the common kinds, and all places."""
    found = find_secrets(read_source(spark, data_dir, "documents"))
    common = F.filter("secrets", lambda s: s["rule"] < len(COMMON_RULES))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rule"] == number)).cast("long")

    counts = [count(number).alias(f"n_{rule.kind}") for number, rule in enumerate(COMMON_RULES)]
    return found.select("doc_id", *counts, F.sha2(joined(common), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
