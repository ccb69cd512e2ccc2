"""Incremental secret scanning across all file versions, using only built-in DataFrame functions.

A blob is a text identified by its SHA-256 hash. A rule's version is a hash of its definition. The ledger is a
persistent table that records which rule versions have scanned each blob and what they found, so a new commit
only scans its new blobs, and a new or edited rule only runs that rule. The ledger stores offsets, never secrets.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tollhouse.llm.corpus import evaluate_once, text_or_empty
from tollhouse.sources.scratch import materialize
from tollhouse.sources.tables import Table

LEDGER_SCHEMA = """
    blob binary, rule_versions array<bigint>, spans array<struct<rule_version: bigint, start: bigint, end: bigint>>
"""
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one type of secret.

    Attributes:
        kind: The label given to this rule's findings.
        pattern: A Java regular expression that must not match the empty string. Its leftmost non-overlapping
            matches are the candidates, and a finding spans a whole match.
        secret_group: The capture group that contains the secret itself.
        min_length: Minimum secret length. Matches with a shorter secret are dropped but still consume their text.
        marker: A substring that every match contains. The regular expression is skipped for blobs without it.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1
    marker: str = ""

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(json.dumps(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20, marker="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*",
        marker="PRIVATE KEY",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", marker="eyJ"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*", marker="Bearer "),
    Rule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", marker="://"),
)


def scan_for_secrets(
    versions: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Run the scans missing from the ledger, append their results, and return the findings for every row.

    ``versions`` has a ``text`` column and the ``keys`` that identify it, such as a path and a commit. The result
    has one row per input row, even for null or duplicate keys: the keys, the ``blob`` hash, and the ``findings``
    (kind, start, end) sorted by start and then by rule order. Offsets are zero-based and in code points, and
    ends are exclusive. Null text is treated as the empty blob. Other columns are ignored, and empty input
    appends nothing to the ledger. Results are written in a single commit, so a failed scan is safe to retry.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("give at least one rule, and each rule once")
    blob_hash = unhex(sha2(text_or_empty(), 256))
    hashed = versions.select(
        struct(*keys).alias("path"),
        blob_hash.alias("blob"),
        text_or_empty().alias("text"),
    )
    paths = materialize(hashed.drop("text"))

    ledger.create_if_missing(LEDGER_SCHEMA)
    unscanned = materialize(_unscanned_blobs(paths, ledger.read(), rules))
    if not unscanned.isEmpty():
        ledger.append(_scan(hashed.join(unscanned, ["blob", "path"]), rules))

    with_findings = paths.join(
        materialize(_findings(ledger.read(), rules)), "blob", "left"
    )
    findings = coalesce("findings", array().cast(FINDINGS_TYPE))
    return with_findings.select(
        "path.*", lower(F.hex("blob")).alias("blob"), findings.alias("findings")
    )


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, each with its pending rule versions and one path to read it from."""
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    missing_versions = coalesce(
        array_except(_versions(rules), "seen"), _versions(rules)
    )
    pending = blobs.join(scanned, "blob", "left").select(
        "blob", "path", missing_versions.alias("rule_versions")
    )
    return pending.filter(size("rule_versions") > 0)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the blobs and return one ledger row per blob, including those with no findings."""
    matches = flatten(array_compact(array(*map(_matches, rules))))
    matched = blobs.select(
        "blob", "rule_versions", matches.alias("matches")
    ).dropDuplicates(["blob"])

    # Spark's regex extraction returns no offsets, so derive them from a running sum of match and gap lengths.
    running_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    exploded = matched.select("blob", "rule_versions", inline_outer("matches"))
    exploded = exploded.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    span = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return exploded.groupBy("blob", "rule_versions").agg(
        collect_list(when(col("counts"), span)).alias("spans")
    )


def _matches(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, or null if nothing matches or the rule isn't pending."""
    text = col("text")
    pattern = lit(rule.pattern)
    version = lit(rule.version).cast("bigint")

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            version.alias("rule_version"),
            index.alias("place"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    def build_match_array(matches: Column) -> Column:
        secrets = (
            regexp_extract_all(text, pattern, rule.secret_group)
            if rule.secret_group
            else matches
        )
        parts = arrays_zip(
            F.slice(split(text, rule.pattern), 1, size(matches)), matches, secrets
        )
        named_parts = parts.cast(
            "array<struct<gap: string, match: string, secret: string>>"
        )
        return when(size(matches) > 0, transform(named_parts, build_match_struct))

    should_scan = array_contains("rule_versions", version) & text.contains(rule.marker)
    return when(
        should_scan,
        evaluate_once(regexp_extract_all(text, pattern, 0), build_match_array),
    )


def _findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the given rules. Those of retired versions stay in the ledger but are ignored."""
    spans = ledger.select("blob", inline("spans"))
    current = spans.withColumn(
        "rule", array_position(_versions(rules), col("rule_version"))
    ).filter("rule > 0")
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(collect_list(struct("start", "rule", "end")))
    findings = transform(
        sorted_spans,
        lambda span: struct(kinds[span["rule"] - 1], span["start"], span["end"]),
    )
    return current.groupBy("blob").agg(findings.cast(FINDINGS_TYPE).alias("findings"))
