"""Find secrets in versioned texts, scanning each content once per version of a rule."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.text import with_other_columns
from panelkit.operators.joins import materialized, possible_matches, row_count_at_most


class SecretRule(NamedTuple):
    """A pattern (Java syntax). Matches whose group ``value`` has under ``min_chars`` characters are dropped.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    version: int
    pattern: str
    value: int
    min_chars: int


RULES = (
    SecretRule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
_SCANNED = "blob binary, kind string, version int"
_FOUND = f"{_SCANNED}, start long, end long"


def blob_id(text: Column) -> Column:
    """The address of a content: its SHA-256. Null is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, text_col: str = "text",
                  rules: Sequence[SecretRule] = RULES, max_broadcast_rows: int = 100_000) -> None:
    """Scan what the ledger has not seen: new contents, and known ones under new rule versions.

    ``ledger`` is a folder that all executors reach. ``<ledger>/scanned`` lists contents and
    rule versions, and ``<ledger>/found`` the findings. Findings are written first: if a run
    dies between the two, the next one scans the same contents again and repeats
    their findings, which ``findings`` merges.
    """
    spark = versions.sparkSession
    for table, schema in (("scanned", _SCANNED), ("found", _FOUND)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{ledger}/{table}")
    scanned = spark.read.schema(_SCANNED).parquet(f"{ledger}/scanned")
    current = F.explode(F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                                  for r in rules)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = versions.select(blob_id(text).alias("blob"), text.alias("text"))
    unseen = materialized(
        contents.select("blob").distinct().select("blob", current.alias("rule")).select("blob", "rule.*")
        .join(scanned, ["blob", "kind", "version"], "left_anti"), "unseen")
    kinds = unseen.groupBy("blob").agg(F.collect_set("kind").alias("kinds"))
    # Either way, known texts are left out where they are read.
    if row_count_at_most(kinds, max_broadcast_rows):
        new = contents.join(F.broadcast(kinds), "blob").dropDuplicates(["blob"])
    else:
        new = (possible_matches(contents, kinds, "blob").where("possible").drop("possible")
               .dropDuplicates(["blob"]).join(kinds, "blob"))
    matches = new.select("blob", F.explode(F.concat(*(
        F.when(F.array_contains("kinds", r.kind) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r))
        .otherwise(F.array()) for r in rules))).alias("m")).select("blob", "m.*")
    so_far = Window.partitionBy("blob", "kind").orderBy("number")
    (matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("counts")
     .select("blob", "kind", "version", (F.col("end") - F.col("size")).alias("start"), "end")
     .write.mode("append").parquet(f"{ledger}/found"))
    unseen.write.mode("append").parquet(f"{ledger}/scanned")


def _matches(text: Column, rule: SecretRule) -> Column:
    """Every match of a rule, in order: its size and the gap before it, in characters.

    Each search starts where the last match ended (``\\G``), so a text is read once.
    """
    pattern = F.lit(r"\G([\s\S]*?)(" + rule.pattern + ")")
    part = lambda group: F.regexp_extract_all(text, pattern, F.lit(group))
    parts = F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), part(2 + rule.value).alias("value"))
    return F.transform(parts, lambda m, i: F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), i.alias("number"),
        F.length(m["gap"]).cast("long").alias("gap"), F.length(m["match"]).cast("long").alias("size"),
        (F.length(m["value"]) >= rule.min_chars).alias("counts")))


def secret_findings(versions: DataFrame, ledger: str, text_col: str = "text",
                    rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Update the ledger and join its findings back to every version that has the content.

    Returns ``row`` (a struct of all input columns but the text, so no name can clash) and ``spans``, an
    array of ``start``, ``rank`` (the rule's place in ``rules``), ``kind`` and ``end``, sorted; positions
    count characters, the end is exclusive. Matches of a rule are leftmost and don't
    overlap. Null and empty texts have no spans; repeated rows each get theirs.
    """
    update_ledger(versions, ledger, text_col, rules)
    ranks = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind} {r.version}"), F.lit(i))))
    found = (versions.sparkSession.read.schema(_FOUND).parquet(f"{ledger}/found").distinct()
             .withColumn("rank", ranks[F.concat_ws(" ", "kind", "version")]).where("rank IS NOT NULL")
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans")))
    rows = with_other_columns(versions, text_col).select("row", blob_id(F.col("text")).alias("blob"))
    none = F.expr("CAST(array() AS array<struct<start:bigint,rank:int,kind:string,end:bigint>>)")
    return rows.join(found, "blob", "left").select("row", F.coalesce("spans", none).alias("spans"))
