"""Secrets in texts: an inverted index of trigrams finds the few texts that each rule's regular expression must read.

Every rule's expression says which trigrams a match cannot do without. Those trigrams are looked up in the texts, and
their postings are combined as the rule demands. Only texts that pass are searched; a rule that demands no trigram
searches all. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its last group, or all of it without groups, has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Rules that every scan reports on.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Further kinds with a fixed opening.
MORE = (
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"(xoxb|xoxp|xoxa|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = (*BASE, *MORE)
#: Alternatives are multiplied out up to this number; beyond it a part of an expression demands nothing.
MOST_ALTERNATIVES = 64
ANY = frozenset([frozenset()])
SPAN = "struct<start:int,order:int,kind:string,end:int>"


def trigrams(pattern: str) -> frozenset[frozenset[str]]:
    """Alternative sets of lower-case trigrams; each match holds all of at least one set. ANY demands nothing."""

    def of(run: str) -> frozenset[str]:
        return frozenset(run[i : i + 3] for i in range(len(run) - 2))

    def both(a: frozenset, b: frozenset) -> frozenset:
        joined = frozenset(x | y for x in a for y in b)
        return joined if len(joined) <= MOST_ALTERNATIVES else a

    def read(items) -> frozenset:
        found, run = ANY, ""
        for kind, value in [*items, (None, None)]:
            name = str(kind)
            if name == "LITERAL":
                run += chr(value).lower()
                continue
            found, run = both(found, frozenset([of(run)])), ""
            if name == "SUBPATTERN":
                found = both(found, read(value[3]))
            elif name == "BRANCH":
                found = both(found, frozenset().union(*map(read, value[1])))
            elif name == "MAX_REPEAT" and value[0] > 0:
                found = both(found, read(value[2]))
        return ANY if frozenset() in found else found

    return read(parser.parse(pattern))


def postings(docs: DataFrame, grams: list[str], key: str) -> DataFrame:
    """The index: one row for each of the trigrams and each key whose text holds it, in any case."""
    table = F.array(*map(F.lit, grams)) if grams else F.array().cast("array<string>")
    low = docs.select(F.col(key).alias("key"), F.lower("text").alias("low"))
    return low.select("key", F.explode(F.filter(table, lambda g: F.contains(F.col("low"), g))).alias("gram")).where("key is not null")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """key and the kinds whose trigram query its postings satisfy; rules that demand no trigram do not appear."""
    demands = [(r.kind, f"{r.kind}{n}", g, len(one)) for r in rules if trigrams(r.pattern) != ANY
               for n, one in enumerate(sorted(map(sorted, trigrams(r.pattern)))) for g in one]
    table = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(a).alias("part"), F.lit(g).alias("gram"), F.lit(n).alias("need")) for k, a, g, n in demands))
    wanted = F.filter(table, lambda d: d["gram"] == F.col("gram"))
    found = postings(docs, sorted({d[2] for d in demands}), key).select("key", "gram", F.explode(wanted).alias("d"))
    held = found.groupBy("key", "d.kind", "d.part", "d.need").agg(F.count_distinct("gram").alias("n")).where("n = need")
    return held.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def matches(rule: Rule, order: int, text: Column) -> Column:
    """The rule's leftmost matches that do not overlap, in characters with exclusive ends; null if there are none."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, start, add, lambda done: done["spans"])
    kept = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
    named = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), named)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """The documents with ``secrets``: an array of start, order (of the rule), kind and end, sorted by place.

    A null or empty text has an empty array. Repeated rows each return, and rows without a key are searched by every
    rule. A column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    index = candidates(docs, rules, key).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
    rows = docs.join(index, docs[key] == index["_key"], "left")
    found = []
    for n, rule in enumerate(rules):
        every = trigrams(rule.pattern) == ANY
        read = F.lit(True) if every else F.col(key).isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
        found.append(F.coalesce(F.when(read, matches(rule, n, F.col("text"))), F.array().cast(f"array<{SPAN}>")))
    return rows.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_key", "_kinds")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """Scanned documents with every secret's text cut out and a mark in its place; overlapping spans give one mark."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        part = F.concat(F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.lit("[secret]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"))

    cut = F.aggregate("secrets", begin, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    rows = scan(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE))
    return rows.select("doc_id", *(number(r.kind) for r in BASE), F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))
