"""Secret scans over a trigram inverted index.

Each rule is a regular expression. The trigrams that every match must hold are
derived from it as a Boolean query; the index keeps a posting list for each
trigram that any rule asks for; intersecting the lists gives the candidates,
and only those are matched against the expression. A rule without mandatory
trigrams is matched against every text. All work is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.rows import unwrap_rows, wrap_rows


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``group`` of each match of ``pattern`` must be ``min_length`` long.

    ``pattern`` must mean the same to Python and Java. With ``any_case``, ASCII
    letters match in either case. ``base`` rules are counted in the result.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    any_case: bool = False
    base: bool = False

    @property
    def java(self) -> str:
        return ("(?i)" if self.any_case else "") + self.pattern


# A run of hex digits or of an access key's characters is found whole or not at
# all, so its least length can stand in the pattern.
RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, min_length=6, any_case=True, base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
    SecretRule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]+"),
)

#: Sets of strings that a part of a pattern can match are followed up to this size.
MOST_STRINGS = 32

#: Matches of a text are dealt with in blocks of this size. Each step of a fold copies what the fold
#: has gathered, so one fold over very many matches would take time by the square of their number.
BLOCK = 256

SPAN = "struct<start:int,rule:int,end:int>"
KEY = ["doc_id", "text_hash"]


def _strings(op, value) -> set[str] | None:
    """All strings that a parsed part can match, or None where they are many."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value)}
    if name == "IN":
        chars = set()
        for kind, item in value:
            if str(kind) == "LITERAL":
                chars.add(chr(item))
            elif str(kind) == "RANGE" and item[1] - item[0] < MOST_STRINGS:
                chars.update(map(chr, range(item[0], item[1] + 1)))
            else:
                return None
        return chars if len(chars) <= MOST_STRINGS else None
    if name == "SUBPATTERN":
        return _joined(value[-1])
    if name == "BRANCH":
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The Boolean query of a pattern: all clauses must hold, each by all trigrams of one option.

    Trigrams are in lower case. An empty list means that nothing is mandatory.
    """
    clauses, found = [], {""}

    def close() -> None:
        if min(map(len, found)) >= 3:
            options = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in found}
            clauses.append(sorted((o for o in options if not any(other < o for other in options)), key=sorted))

    for op, value in regex_parser.parse(pattern):
        more = _strings(op, value)
        if more is not None and len(found) * len(more) <= MOST_STRINGS:
            found = {a + b for a in found for b in more}
        else:
            close()
            found = {""} if more is None else more
    close()
    return clauses


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and a hash that tells texts of the same doc_id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def build_postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id, text_hash) for each listed trigram of a text."""
    lowered = texts.select(*KEY, F.lower("text").alias("lowered"))
    found = F.array(*(F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams))
    return lowered.select(F.explode(F.array_compact(found)).alias("trigram"), *KEY)


def intersect_postings(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Candidates: doc_id, text_hash and the numbers of the rules whose trigram query holds."""

    def holds(rule: SecretRule) -> Column:
        has = lambda option: reduce(Column.__and__, (F.array_contains("trigrams", t) for t in sorted(option)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(has, c)) for c in trigram_query(rule.pattern)))

    listed = [F.when(holds(rule), F.lit(i)) for i, rule in enumerate(rules) if trigram_query(rule.pattern)]
    by_text = postings.groupBy(*KEY).agg(F.collect_set("trigram").alias("trigrams"))
    return by_text.select(*KEY, F.array_compact(F.array(*listed)).alias("rules")).filter(F.size("rules") > 0)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    starts = lambda whole: F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
    # The array of one array names the items, which are thus computed once and not for each block.
    return F.flatten(F.transform(F.array(items), lambda whole: F.transform(starts(whole), lambda at: F.slice(whole, at, BLOCK))))


def match_spans(rule: SecretRule, number: int) -> Column:
    """Spans of a rule's matches in column ``text``, by code points; matches that are too short are dropped."""
    pattern = F.lit(rule.java)
    steps = F.arrays_zip(
        F.split("text", rule.java, -1).alias("before"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        kept = F.when(F.length(x["part"]) >= rule.min_length, F.concat(state["spans"], span))
        return F.struct(end.alias("at"), kept.otherwise(state["spans"]).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        joined = lambda done: F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")
        return F.aggregate(block, begin, step, lambda done: F.struct(done["at"].alias("at"), joined(done)))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    spans = F.aggregate(_blocks(steps), begin, block_step, lambda done: F.flatten(done["blocks"]))
    return F.when(F.col("text").rlike(rule.java), spans)


def secret_spans(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Per text with secrets: doc_id, text_hash and its sorted, distinct spans."""
    texts = _texts(docs)
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for option in clause for t in option})
    candidates = intersect_postings(build_postings(texts, trigrams), rules).withColumnsRenamed(
        {"doc_id": "id", "text_hash": "hash"})
    indexed = [
        F.when(F.array_contains("rules", i), match_spans(rule, i))
        for i, rule in enumerate(rules) if queries[i]
    ]
    full = [match_spans(rule, i) for i, rule in enumerate(rules) if not queries[i]]
    same = texts["doc_id"].eqNullSafe(candidates["id"]) & (texts["text_hash"] == candidates["hash"])
    parts = [texts.join(candidates, same).select(*KEY, F.array_compact(F.array(*indexed)).alias("found"))]
    if full:
        parts.append(texts.select(*KEY, F.array_compact(F.array(*full)).alias("found")))
    spans = reduce(DataFrame.union, parts).filter(F.size("found") > 0).select(*KEY, F.flatten("found").alias("found"))
    # Repeated rows find the same spans, of which the set keeps one; no rule is in both parts.
    return (
        spans.groupBy(*KEY).agg(F.array_sort(F.flatten(F.collect_set("found"))).alias("spans"))
        .filter(F.size("spans") > 0)
    )


def _with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``docs`` with a column ``secret_spans`` (empty array: none) and nothing else changed."""
    spans = secret_spans(docs, rules).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    same = docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == spans["_hash"])
    none = F.array().cast(f"array<{SPAN}>")
    return docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), F.coalesce("spans", none).alias("secret_spans"))


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Counts, digest and list of the secrets in each row of ``docs`` (doc_id, text).

    Null and empty texts have none. Rows are kept one to one, repeated rows and
    null doc_ids included. Spans of different kinds may overlap; they are listed
    as kind:start:end by start, then by the order of ``rules``.
    """
    base = [i for i, rule in enumerate(rules) if rule.base]
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    listing = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
    own = F.filter("secret_spans", lambda s: s["rule"].isin(base))
    found = _with_spans(docs.select("doc_id", "text"), rules)
    hits = F.transform("secret_spans", lambda s: s["rule"])
    counts = [
        (F.size(hits) - F.size(F.array_remove(hits, i))).cast("long").alias(f"n_{rules[i].kind}") for i in base
    ]
    return found.select("doc_id", *counts, F.sha2(listing(own), 256).alias("base_sha256"), listing(F.col("secret_spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping ones by a single mask."""

    def step(state: Column, span: Column) -> Column:
        clear = F.substring(state["source"], state["at"] - state["offset"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], clear, F.lit(mask))).otherwise(state["text"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"), state["source"].alias("source"), state["offset"].alias("offset"))

    def block_step(state: Column, block: Column) -> Column:
        # The part of the text that the block's spans are cut from, so that no span is looked for from the text's start.
        source = F.substring("text", state["at"] + 1, F.array_max(F.transform(block, lambda s: s["end"])) - state["at"])
        begin = F.struct(state["at"].alias("at"), F.lit("").alias("text"), source.alias("source"), state["at"].alias("offset"))
        joined = lambda done: F.concat(state["parts"], F.array(done["text"])).alias("parts")
        return F.aggregate(block, begin, step, lambda done: F.struct(done["at"].alias("at"), joined(done)))

    rest = lambda done: F.substring("text", done["at"] + 1, F.length("text"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(
        _blocks(F.col("secret_spans")), begin, block_step, lambda done: F.concat(F.array_join(done["parts"], ""), rest(done)))
    text = F.when(F.size("secret_spans") > 0, whole).otherwise(F.col("text"))
    return unwrap_rows(_with_spans(wrap_rows(docs), rules), docs.columns, text)


def scan_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
