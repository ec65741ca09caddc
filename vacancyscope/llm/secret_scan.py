"""Secrets in texts: find them with a trigram index, report or mask them.

Each rule is a regular expression. From it follows a Boolean query over letter
triples that every match must hold: an "or" of sets, each to be held whole. The
index lists, for the triples that some rule asks for, the documents that hold
them; intersecting those postings leaves the candidates of each rule, and only
they are searched with its expression. A rule without mandatory triples, such
as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``min_length`` characters or more.

    Matches are the leftmost non-overlapping ones; those that are too short are
    dropped after matching. Letters are ASCII; ``(?i:...)`` ignores their case.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


ASSIGN = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
#: Credentials with a fixed shape, by their issuers' published prefixes.
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs)_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("login_url", r"[a-z]+://[^\s/:@]+:([^\s/:@]+)@", 3, 1),
)

_GAP = None


def _fragments(nodes) -> list[tuple]:
    """The ways to match ``nodes``, each as characters with gaps where anything may stand."""
    ways = [()]
    for op, arg in nodes:
        name = str(op)
        if name == "LITERAL":
            more = [(chr(arg),)]
        elif name == "IN" and len(arg) <= 8 and all(str(kind) == "LITERAL" for kind, _ in arg):
            more = [(chr(code),) for _, code in arg]
        elif name == "AT":
            more = [()]
        elif name == "SUBPATTERN":
            more = _fragments(arg[3])
        elif name == "BRANCH":
            more = [way for branch in arg[1] for way in _fragments(branch)]
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            more = [(), *_fragments(arg[2])]
        elif name == "MAX_REPEAT" and arg[0] > 0:
            more = [(*way, _GAP) for way in _fragments(arg[2])]
        else:
            more = [(_GAP,)]
        ways = [before + after for before, after in itertools.product(ways, more)]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case letter triples of which every match holds one set whole.

    Empty if some match needs no triple at all; the rule then reads every text.
    """
    sets = set()
    for way in _fragments(re._parser.parse(pattern)):
        triples = zip(way, way[1:], way[2:])
        sets.add(frozenset("".join(t).lower() for t in triples if _GAP not in t))
    sets = [s for s in sets if not any(other < s for other in sets)]
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def postings(docs: DataFrame, triples: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index: a row (``triple``, ``id``) for each document that holds the triple in either case."""
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("body"))
    held = F.array_compact(F.array(*[F.when(F.contains("body", F.lit(t)), F.lit(t)) for t in triples]))
    return lowered.select("id", F.explode(held).alias("triple"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """``id`` and the ``kinds`` of rules whose trigram query the document meets."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    triples = sorted({t for sets in queries.values() for s in sets for t in s})
    held = (postings(docs, triples, id_col, text_col)
            .groupBy("id").agg(F.collect_set("triple").alias("held")))

    def met(sets: list[frozenset[str]]) -> Column:
        whole = [functools.reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(s)]) for s in sets]
        return functools.reduce(Column.__or__, whole)

    kinds = F.array_compact(F.array(*[F.when(met(sets), F.lit(kind)) for kind, sets in queries.items() if sets]))
    return held.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as (start, order, end, kind), in code points, end exclusive.

    The texts between matches and the matches themselves alternate, so their
    running lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:long,order:int,end:long,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        long_enough = F.char_length(part["value"]) >= rule.min_length
        return F.struct(end.alias("at"),
                        F.when(long_enough, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step,
                        lambda state: state["found"])
    return F.when(F.rlike(text, pattern), found).otherwise(none)


def _searched(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """Every input row as ``row``, its text as ``body`` and its sorted ``spans``."""
    found = candidates(docs, rules, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    joined = rows.join(found, F.col("row_id").eqNullSafe(F.col("id")), "left")
    spans = [
        _spans(F.col("body"), rule, order) if not trigram_query(rule.pattern)
        else F.when(F.array_contains("kinds", rule.kind), _spans(F.col("body"), rule, order))
        for order, rule in enumerate(rules)
    ]
    return joined.select("row", "body", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for every input row, those without a secret included.

    ``spans`` is an array of (start, order, end, kind), sorted by start, then by
    the rule's place in ``rules``. A null text counts as empty. Rows may repeat
    or lack an id; each is searched by its own text. Other columns are ignored.
    """
    return (_searched(docs.select(id_col, text_col), rules, id_col, text_col)
            .select(F.col(f"row.{id_col}").alias(id_col), "spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with ``mask`` in place of each stretch that secrets cover.

    Texts without a secret stay as they are, null included.
    """
    body = F.col("body")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(body, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], between, F.lit(mask))).alias("out"))

    rest = F.char_length(body)
    masked = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
                         lambda state: F.concat(state["out"], F.substring(body, (state["at"] + 1).cast("int"), rest)))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row")[text_col])
    return (_searched(docs, rules, id_col, text_col)
            .select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
