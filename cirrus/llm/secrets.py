"""Secret scans over every historical version of a text, with a ledger of what was scanned.

A version is addressed by the SHA-256 of its text (its blob). The ledger, a Parquet folder,
remembers for each blob the rules it was scanned with and what they found. A later scan reads
only blobs, or blobs with changed rules, that the ledger lacks, and joins the findings back to
every path and version that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import new_shared_folder, read_corpus_table, written
from cirrus.sources.sinks import read_if_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, left to right without overlap, whose ``group`` has ``least`` characters or more.

    A match that is too short is dropped after it was made: the search goes on behind it.
    """

    kind: str
    pattern: str
    group: int
    least: int
    any_case: bool = False

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        return [m.span() for m in re.finditer(self.pattern, text, flags)
                if m.end(self.group) - m.start(self.group) >= self.least]


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more; shorter runs can't hide one, so they need not be matched first.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
LEDGER = "blob binary, versions array<string>, findings array<struct<version: string, start: int, end: int>>"


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, add it there, and return ``id``, ``blob`` and ``findings`` per row of ``texts``.

    ``texts`` has ``id`` (any type that can be compared: a path, a path with its version) and
    ``text``; NULL counts as empty. One row of each new blob is scanned. Findings are sorted by
    start, then by the order of ``rules``; positions count code points, ends are exclusive.
    """
    spark = texts.sparkSession
    versions = [rule.version for rule in rules]
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    paths = written(texts.select("id", blob.alias("blob")), "blob-paths")
    blobs = paths.groupBy("blob").agg(F.min("id").alias("id"))
    known = read_if_exists(spark, ledger)
    if known is not None:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    missing = F.array_except(F.array(*map(F.lit, versions)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = written(blobs.select(F.col("id").alias("first"), "blob", missing.alias("missing")).where("size(missing) > 0"), "unseen")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_version = {rule.version: rule for rule in rules}
        for batch in batches:
            findings = [[{"version": v, "start": a, "end": b} for v in missing for a, b in by_version[v].spans(text or "")]
                        for text, missing in zip(batch["text"], batch["missing"])]
            yield pd.DataFrame({"blob": batch["blob"], "versions": batch["missing"], "findings": findings})

    # One row per new blob keeps its text. The list of blobs is small next to the texts: hashing
    # it spares a sort of the texts.
    new = texts.join(unseen.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("first")) & (blob == F.col("blob")))
    new.select("blob", "text", "missing").mapInPandas(scan, LEDGER).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, v in enumerate(versions) for x in (v, i)])
    found = F.filter(F.flatten(F.collect_list("findings")), lambda f: f.version.isin(versions))
    found = F.array_sort(F.array_distinct(F.transform(found, lambda f: F.struct(
        f.start.alias("start"), order[f.version].alias("rule"), f.end.alias("end")))))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    findings = (spark.read.schema(LEDGER).parquet(ledger).where("size(findings) > 0").groupBy("blob").agg(found.alias("found"))
                .select("blob", F.transform("found", lambda f: F.struct(
                    kinds[f.rule].alias("kind"), f.start.alias("start"), f.end.alias("end"))).alias("findings")))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return (paths.join(written(findings, "findings"), "blob", "left")
            .select("id", "blob", F.coalesce("findings", none).alias("findings")))


def redact(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without one stay as they are.

    Overlapping findings become one mask. Other columns are unchanged.
    """
    found = scan_unseen(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), ledger)
    spans = written(found.where("size(findings) > 0").select("id", "blob", "findings").distinct(), "secrets")
    joined = docs.alias("d").join(spans.hint("shuffle_hash").alias("s"), F.col(f"d.{key}").eqNullSafe(F.col("s.id")) & (
        F.unhex(F.sha2(F.coalesce(F.col(f"d.{text}"), F.lit("")), 256)) == F.col("s.blob")), "left")
    # Copy the text from the end of one finding to the start of the next.
    cleaned = F.aggregate(
        F.col("s.findings"), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda state, f: F.struct(
            F.when(f.start >= state.at, F.concat(state.out, F.substring(F.col(f"d.{text}"), state.at + 1, f.start - state.at), F.lit(mask)))
            .otherwise(state.out).alias("out"),
            F.greatest(state.at, f.end).alias("at")),
        lambda state: F.concat(state.out, F.substring(F.col(f"d.{text}"), state.at + 1, F.length(F.col(f"d.{text}")))))
    return joined.select(*[F.when(F.col("s.findings").isNull(), F.col(f"d.{c}")).otherwise(cleaned).alias(c) if c == text
                           else F.col(f"d.{c}") for c in docs.columns])


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document: counts per kind, and all spans as ``kind:start:end`` with their digest."""
    docs = read_corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    found = scan_unseen(docs, new_shared_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    return found.select(F.col("id").alias("doc_id"), *[count(rule.kind) for rule in RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
