"""Incremental secret scanning across all versions of all documents.

Each distinct text (a blob) is identified by its content hash. A ledger records the rule versions
each blob has been scanned with, along with their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, so a nightly run scans only new texts, and adding or editing a rule
reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.llm.columns import content_hash, let, empty_if_null, pack_row, unpack_row
from turnout.sources.scratch import stage
from turnout.sources.tables import Table


class SecretRule(NamedTuple):
    """A Java regex whose capture `group` is the secret. The group must end where the match ends.

    Non-overlapping matches are found left to right, then filtered to those whose secret has at
    least `min_length` characters. A finding spans only the secret, unless `whole_match` is set, in
    which case it includes the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Any edit changes it, which invalidates earlier findings."""
        # Omit `whole_match` when unset, so that ledgers written without it stay valid.
        fields = tuple(self) if self.whole_match else self[:-1]
        return f"{self.kind}@{hashlib.sha256(repr(fields).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials in standard formats: PEM, JSON Web Tokens and URL userinfo.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = GENERIC_RULES + FORMAT_RULES

# `substring` scans from the start of a string, so redaction uses blocks of this many code points.
BLOCK_CHARS = 256

SPAN_SCHEMA = "start: int, end: int"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<struct<rule: string, {SPAN_SCHEMA}>>"


class SecretLedger:
    """The scan ledger at `path`. Each run appends atomically; concurrent writers are unsupported."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self.rules = rules
        self._entries = Table(spark, path, LEDGER_SCHEMA)
        self._versions = F.lit([rule.version for rule in rules])

    def scan(
        self,
        documents: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Update the ledger and add a `secrets` array column.

        Each element is a struct of `kind`, `start` and `end` (0-based code point offsets, end
        exclusive), sorted by start and then rule order. Secrets of different kinds may overlap. Null
        or empty text has no secrets, and long text is never truncated. `key_cols`, such as a path
        and a revision, may be non-unique or null. Each input row yields one output row, including
        duplicates, and an existing `secrets` column is overwritten.
        """
        self.update(documents, key_cols, text_col)
        packed = pack_row(documents, blob=content_hash(text_col)).join(
            self._secrets(), "blob", "left"
        )
        return unpack_row(packed, secrets=F.coalesce("secrets", F.array()))

    def update(
        self,
        documents: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return the new entries."""
        texts = documents.select(
            content_hash(text_col), F.xxhash64(*key_cols), empty_if_null(text_col)
        )
        texts = texts.toDF("blob", "holder", "text")
        unscanned = stage(self._unseen(texts))
        # Including `holder` in the join key avoids skew from heavily duplicated blobs.
        findings = _scan_for_secrets(
            texts.join(unscanned, ["blob", "holder"]), self.rules
        )
        return self._entries.append(
            unscanned.drop("holder").join(findings, "blob", "left")
        )

    def compact(self) -> None:
        """Compact the appends from multiple runs into one."""
        self._entries.compact()

    def _unseen(self, texts: DataFrame) -> DataFrame:
        applied_rules = F.flatten(F.collect_list("rules"))
        pending_rules = F.array_except(self._versions, F.coalesce("seen", F.array()))
        return (
            texts.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(
                self._entries.read().groupBy("blob").agg(applied_rules.alias("seen")),
                "blob",
                "left",
            )
            .select("blob", "holder", pending_rules.alias("rules"))
            .where("size(rules) > 0")
        )

    def _secrets(self) -> DataFrame:
        """Return blobs with findings under the current rules, staged so Spark knows the size."""
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), F.col("rank"))
        secret = F.struct(kind.alias("kind"), "start", "end").alias("secret")
        secrets = F.sort_array(F.collect_set(F.struct("start", "rank", secret)))[
            "secret"
        ]
        return stage(
            self._entries.read()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rank", F.array_position(self._versions, F.col("rule")).cast("int")
            )
            .where("rank > 0")
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret, or each group of overlapping secrets, with a single `mask`.

    Null text stays null. Runtime is linear in the text length, regardless of the number of secrets.
    """
    # With starts and ends sorted independently, the gap from an end to the next start has no secret.
    clean_starts = F.array_prepend(F.sort_array(secrets["end"]), 0)
    clean_ends = F.array_append(F.sort_array(secrets["start"]), F.length(text))

    def extract_clean_segments(blocks: Column) -> Column:
        return F.zip_with(
            clean_starts,
            clean_ends,
            lambda start, end: _substring_from_blocks(blocks, start, end),
        )

    segments = let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0),
        extract_clean_segments,
    )
    return F.when(F.size(secrets) > 0, F.array_join(segments, mask)).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return code points `[start, end)` of a text split into blocks, or null if `end < start`."""
    indices = F.sequence(
        *((offset / BLOCK_CHARS).cast("int") for offset in (start, end))
    )
    joined_blocks = F.array_join(
        F.transform(indices, lambda index: F.get(blocks, index)), ""
    )
    return F.when(
        end >= start, F.substring(joined_blocks, start % BLOCK_CHARS + 1, end - start)
    )


def _scan_for_secrets(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply the rules listed in each blob's `rules` column; return only blobs with `findings`.

    Spark's regex extraction does not return offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """
    matches = texts.select(
        "blob", F.inline(F.concat(*map(_extract_matches, rules)))
    ).distinct()
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    finding = F.struct("rule", F.expr("end - length").alias("start"), "end")
    return (
        matches.withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .where("long_enough")
        .groupBy("blob")
        .agg(F.collect_list(finding).alias("findings"))
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's finding `length` and its end relative to the previous end (`advance`)."""

    def build_match_struct(parts: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(parts["before"]) + F.length(parts["match"])).alias("advance"),
            F.length(parts["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(parts["secret"]) >= rule.min_length).alias("long_enough"),
        )

    def build_match_array(matches: Column) -> Column:
        parts = F.arrays_zip(
            F.slice(F.split("text", rule.pattern), 1, F.size(matches)),
            matches,
            F.regexp_extract_all("text", F.lit(rule.pattern), rule.group),
        ).cast("array<struct<before: string, match: string, secret: string>>")
        return F.when(F.size(matches) > 0, F.transform(parts, build_match_struct))

    match_array = let(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0), build_match_array
    )
    return F.coalesce(
        F.when(F.array_contains("rules", rule.version), match_array), F.array()
    )
