"""Incrementally scan all file versions for secrets, deduplicating by content hash.

Uses only DataFrame and SQL functions, so no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from shelfmark.bounded import MeasuredTable, measure
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.files import exists
from shelfmark.workspace import materialize

_FINDINGS_SCHEMA = (
    "array<struct<kind:string,start:bigint,value_start:bigint,end:bigint>>"
)
_LEDGER_SCHEMA = f"blob_id binary, rule_version string, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex, with leftmost, non-overlapping matches.

    Capture group ``value_group`` holds the secret and must be at the end of the match. Matches
    whose secret is shorter than ``min_value_length`` are dropped but still consume their input.
    Patterns must not match the empty string, and those with a value group must not depend on text
    outside the match, for example through lookarounds.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that only modified rules are rerun."""
        content = f"{self.value_group}:{self.min_value_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the publicly documented formats of private keys, GitHub tokens and JWTs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)


class ScanResult(NamedTuple):
    """The findings for each file version and the number of blobs scanned."""

    versions: DataFrame
    blobs_scanned: int


def blob_id(text: Column) -> Column:
    """Return the SHA-256 content hash of ``text``, treating null as an empty string."""
    return unhex(sha2(coalesce(text.cast("string"), lit("")), 256))


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table with one row per scanned (blob, rule version) pair.

    Each row lists all findings for its pair, if any, as offsets; the matched text is never stored.
    Rows are self-contained, so an interrupted scan leaves a valid ledger and the next scan picks
    up the remaining work. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> ScanResult:
        """Update the ledger from the ``text`` of ``versions`` and return each row's findings.

        ``keys`` are the columns that identify a file version, such as path and revision. The
        result contains those columns, ``blob_id`` and ``findings``, an array of
        ``(kind, start, value_start, end)`` sorted by start and then by position in ``rules``.
        Offsets are zero-based code point positions, and ``end`` is exclusive.

        Texts are scanned in full, with null treated as empty. Each input row produces one output
        row, even with null or duplicate keys, so empty input produces empty output. Other columns
        are ignored. A key named ``blob_id`` or ``findings`` is replaced by that result column.
        """
        rules = list(dict.fromkeys(rules))
        keys = [key for key in keys if key.lower() not in ("blob_id", "findings")]
        text_hash = blob_id(col("text")).alias("blob_id")
        version_blobs = materialize(
            versions.select(struct(*keys).alias("version"), text_hash)
        )

        unseen = measure(
            self._unseen(version_blobs.select("blob_id").distinct(), rules)
        )
        if unseen.rows:
            blobs = _deduplicate_blobs(
                versions.select(text_hash, col("text").cast("string")), unseen
            )
            _scan_blobs(blobs, rules).write.mode("append").parquet(self.path)

        joined = lookup_join(version_blobs, self._findings(rules), ["blob_id"])
        findings = coalesce("findings", array().cast(_FINDINGS_SCHEMA)).alias(
            "findings"
        )
        return ScanResult(joined.select("version.*", "blob_id", findings), unseen.rows)

    def entries(self) -> DataFrame:
        """Read the ledger's ``blob_id``, ``rule_version`` and ``findings`` columns."""
        reader = self.spark.read.schema(_LEDGER_SCHEMA)
        if exists(self.spark, self.path):
            return reader.parquet(self.path)
        return reader.parquet().limit(0)

    def _entries_of(self, rules: Sequence[Rule]) -> DataFrame:
        return self.entries().filter(
            col("rule_version").isin([rule.version for rule in rules])
        )

    def _unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs missing a ledger entry for any rule, with their pending rule versions."""
        scanned = self._entries_of(rules).groupBy("blob_id")
        scanned = scanned.agg(collect_set("rule_version").alias("done"))
        rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
        pending = coalesce(array_except(rule_versions, "done"), rule_versions).alias(
            "due"
        )
        return (
            blobs.join(scanned, "blob_id", "left")
            .select("blob_id", pending)
            .filter(size("due") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted findings for each blob, omitting blobs with no findings."""
        rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
        findings = self._entries_of(rules).select(
            "blob_id",
            array_position(rule_versions, col("rule_version")).alias("rule_no"),
            explode("findings").alias("finding"),
        )
        ordered = sort_array(collect_set(struct("finding.start", "rule_no", "finding")))
        return findings.groupBy("blob_id").agg(ordered["finding"].alias("findings"))


def _deduplicate_blobs(texts: DataFrame, unseen: MeasuredTable) -> DataFrame:
    """Return one row per unseen blob.

    Duplicates are dropped map-side, so a heavily duplicated blob is shuffled only once per task.
    """
    if unseen.is_small:
        texts = texts.join(unseen.for_join(), "blob_id", "left_semi")
    return texts.dropDuplicates(["blob_id"]).join(unseen.for_join(), "blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run the pending rules on each blob.

    No built-in function returns the offsets of all matches. Since gaps and matches alternate, the
    offsets are computed from a running total of their lengths. Rows are already partitioned by
    blob, so no further shuffle is needed.
    """

    def per_rule(build_expr) -> Column:
        return coalesce(
            *[
                when(col("rule_version") == rule.version, build_expr(rule))
                for rule in rules
            ]
        )

    def extract_secret(rule: Rule) -> Column:
        if not rule.value_group:
            return col("hit.matches")
        return regexp_extract("hit.matches", rule.pattern, rule.value_group)

    matches = per_rule(lambda rule: regexp_extract_all("text", lit(rule.pattern), 0))
    gaps = when(size("matches") > 0, per_rule(lambda rule: split("text", rule.pattern)))
    keys = ["blob_id", "rule_version"]
    hits = (
        blobs.select("blob_id", "text", explode("due").alias("rule_version"))
        .withColumn("matches", matches)
        .select(*keys, "matches", gaps.alias("gaps"))
        .select(
            *keys, posexplode_outer(arrays_zip("matches", "gaps")).alias("place", "hit")
        )
        .select(
            *keys,
            "place",
            length("hit.gaps").alias("gap"),
            length("hit.matches").alias("length"),
            length(per_rule(extract_secret)).alias("value_length"),
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = struct(
        per_rule(lambda rule: lit(rule.kind)).alias("kind"),
        (col("end") - col("length")).alias("start"),
        (col("end") - col("value_length")).alias("value_start"),
        "end",
    )
    is_long_enough = col("value_length") >= per_rule(
        lambda rule: lit(rule.min_value_length)
    )
    return (
        hits.withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .groupBy(*keys)
        .agg(collect_list(when(is_long_enough, finding)).alias("findings"))
    )
