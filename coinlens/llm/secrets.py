"""Secrets in documents, found by rules through an inverted index of trigrams.

1. Each rule's regular expression gives the trigrams that a matching text must
   hold (trigrams.py).  One pass over the texts makes postings for these trigrams
   and applies the rules that have none.
2. Postings are intersected, which leaves a few candidates per rule.
3. Only candidates are searched with the rule itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.membership import likely_among
from coinlens.llm.store import corpus_table, saved
from coinlens.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` from left to right, without overlaps; one counts if
    its ``group`` has ``least`` characters.  The pattern must mean the same in Java
    and in Python."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


NAMES = "(?i:password|passwd|secret|token|api_?key)"
RULES = [
    Rule("assign", NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=1, least=12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host_token", "(?:gh[opsu]_|glpat-|xox[abps]-)[A-Za-z0-9-]{20,}"),
]
#: Rules that are counted one by one in secret_counts.
COUNTED = ("assign", "access", "hex")

KEY = ["doc_id", "text_key"]
PIECES = "array<struct<kind: string, gap: int, length: int, valid: boolean>>"


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _pieces(rule: Rule, text: Column) -> Column:
    """The rule's matches in order: characters since the one before, length, and
    whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    gaps = F.split(text, rule.pattern, -1)
    zipped = F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("all"), value.alias("value")),
        lambda x: F.struct(
            F.lit(rule.kind).alias("kind"),
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["all"]).alias("length"),
            (F.char_length(x["value"]) >= rule.least).alias("valid"),
        ),
    )
    return F.when(F.size(found) > 0, zipped).otherwise(F.array()).cast(PIECES)


def trigram_index(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id, text_key, trigrams, pieces`` per document: which of the trigrams that
    ``rules`` ask for it holds, and matches of the rules that ask for none."""
    wanted = sorted({t for rule in rules for needed in trigram_query(rule.pattern) for t in needed})
    scanned = [_pieces(rule, F.col("text")) for rule in rules if not trigram_query(rule.pattern)]
    held = [F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in wanted]
    none = F.array().cast("array<string>")
    return _keyed(docs).withColumn("lower", F.lower("text")).select(
        *KEY,
        F.array_compact(F.array(*held)).alias("trigrams") if held else none.alias("trigrams"),
        F.concat(F.array().cast(PIECES), *scanned).alias("pieces"),
    )


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id, text_key, kinds``: documents that hold all trigrams of one of a
    rule's sets, with the kinds of these rules."""
    sets = [
        (rule.kind, number, trigram, len(needed))
        for rule in rules
        for number, needed in enumerate(trigram_query(rule.pattern))
        for trigram in needed
    ]
    asked = index.sparkSession.createDataFrame(sets, "kind string, number int, trigram string, needed int")
    postings = index.select(F.explode("trigrams").alias("trigram"), *KEY).distinct()
    found = postings.join(F.broadcast(asked), "trigram").groupBy(*KEY, "kind", "number", "needed").count()
    return found.filter("count = needed").groupBy(*KEY).agg(F.collect_set("kind").alias("kinds"))


def _same(left: str, right: str) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in KEY])


def _spans(docs: DataFrame, index: DataFrame, rules: list[Rule]) -> DataFrame:
    found = saved(candidates(index, rules).withColumn("number", F.xxhash64(*KEY)), "secret-candidates")
    likely = likely_among(_keyed(docs), F.xxhash64(*KEY), found, "number")  # few texts are shuffled
    asked = likely.alias("d").join(found.alias("c"), _same("d", "c")).select("d.*", "kinds")
    verified = [
        F.when(F.array_contains("kinds", rule.kind), _pieces(rule, F.col("text"))).otherwise(F.array().cast(PIECES))
        for rule in rules if trigram_query(rule.pattern)
    ]
    verified = asked.select(*KEY, F.concat(F.array().cast(PIECES), *verified).alias("pieces"))
    pieces = index.select(*KEY, "pieces").unionByName(verified).filter(F.size("pieces") > 0)
    pieces = pieces.select(*KEY, F.posexplode("pieces").alias("number", "piece")).distinct().select(*KEY, "number", "piece.*")
    until = Window.partitionBy(*KEY, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(until)
    return pieces.withColumn("end", end).filter("valid").select(*KEY, "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id, text_key, kind, start, end``: all that ``rules`` find in the whole
    texts of ``docs``, in code points, the end exclusive.

    Rows equal in ``doc_id`` and text give their spans once; ``text_key``, a hash of
    the text, tells apart others with the same or no ``doc_id``.  Null and empty
    texts hold nothing.  Spans of different rules may overlap.
    """
    return _spans(docs, saved(trigram_index(docs, rules), "trigram-index"), rules)


def secret_counts(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, how many spans of each COUNTED kind it
    has, a hash of these and ``spans``, a list of all (``kind:start:end``, by start,
    then in the order of the rules)."""
    index = saved(trigram_index(docs, rules), "trigram-index")
    order = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    span = F.struct("start", order.alias("rule"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    per_doc = _spans(docs, index, rules).groupBy(*KEY).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in COUNTED],
        F.sort_array(F.collect_list(F.when(F.col("kind").isin(*COUNTED), span))).alias("counted"),
        F.sort_array(F.collect_list(span)).alias("all"),
    )
    rows = index.select(*KEY).alias("d").join(per_doc.alias("s"), _same("d", "s"), "left")
    joined = {name: F.coalesce(F.array_join(F.col(name)["span"], ","), F.lit("")) for name in ("counted", "all")}
    return rows.select(
        "d.doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(joined["counted"].cast("binary"), 256).alias("base_sha256"),
        joined["all"].alias("spans"),
    )


def run_secret_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_counts(corpus_table(spark, base_dir, "documents"))
