"""Incrementally scan every version of every file for secrets.

Each text is a *blob*, content-addressed by its SHA-256. A ledger table records which rule versions have scanned each
blob and what they found. A run scans only the (blob, rule version) pairs missing from the ledger: new content is
scanned with all rules, known content only with new or edited rules, and copies, renames and reverts are skipped. The
findings are then joined back to every path that contains the blob.

The ledger stores offsets, never the secrets themselves. Each run appends to it atomically, so an interrupted run leaves
it unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    expr,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
)

from marketloop.llm.arrays import rebatch_by_size
from marketloop.llm.secret_rules import STANDARD_RULES, SecretRule
from marketloop.llm.steps import salted_join, stored, sanitize_text
from marketloop.llm.wide_joins import sparse_join
from marketloop.sources.store import Table

FOUND = "array<struct<rule_version: string, start: int, end: int>>"
LEDGER = f"blob binary, rule_versions array<string>, found {FOUND}"
FINDINGS = "array<struct<kind: string, start: int, end: int>>"

CHUNK_BYTES = 4 << 20


class SecretScanResult(NamedTuple):
    """The result ``rows`` of a scan, with the number of blobs and (blob, rule version) pairs scanned."""

    rows: DataFrame
    blobs_scanned: int
    pairs_scanned: int


def scan_secrets(
    file_versions: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    path: Sequence[str] = ("doc_id",),
) -> SecretScanResult:
    """Update the ``ledger`` to cover the full ``text`` of every row, and return the findings for each row.

    ``path`` lists the columns that locate a text, such as repository, commit and file. The result has those columns,
    the hex-encoded ``blob``, and the ``findings`` for the given rules: ``kind``, plus ``start`` and ``end`` in code
    points, sorted by start and then by rule order. Findings from different rules may overlap.

    Null text is treated as empty and has no findings. Paths may be null or duplicated, duplicate rows are preserved,
    and empty input gives empty output. Other columns are ignored. Each text is loaded in full by a single task and
    needs a few times its size in memory.
    """
    rules = list(dict.fromkeys(rules))
    if not rules or not path or {"blob", "findings"} & {*path}:
        raise ValueError(
            "A scan needs rules, and path columns that are not named blob or findings"
        )
    texts = file_versions.select(
        struct(*path).alias("path"), sanitize_text().alias("text")
    )
    hashed_texts = texts.selectExpr(
        "*", "unhex(sha2(text, 256)) AS blob", "xxhash64(path) AS holder"
    )
    paths = stored(hashed_texts.drop("text"))
    blob_count, pair_count = _scan_and_record(
        hashed_texts,
        _plan_pending_scans(paths, ledger.create(LEDGER).read(), rules),
        ledger,
        rules,
    )
    with_findings = salted_join(
        paths, stored(_get_active_findings(ledger.read(), rules)), "blob", col("holder")
    )
    findings = coalesce("findings", array().cast(FINDINGS)).alias("findings")
    return SecretScanResult(
        with_findings.select("path.*", lower(F.hex("blob")).alias("blob"), findings),
        blob_count,
        pair_count,
    )


def _plan_pending_scans(
    paths: DataFrame, ledger_entries: DataFrame, rules: list[SecretRule]
) -> DataFrame:
    """Build the ``due`` mask for each ``blob`` and ``holder`` (path hash): one digit per rule, 1 if pending.

    Only one holder per blob is marked for scanning.
    """
    scanned_blobs = ledger_entries.selectExpr(
        "blob", "bigint(NULL) AS holder", "rule_versions"
    )
    combined = paths.select("blob", "holder").unionByName(
        scanned_blobs, allowMissingColumns=True
    )
    pending_flags = (
        expr(f"if(any(array_contains(rule_versions, '{rule.version}')), '0', '1')")
        for rule in rules
    )
    representatives = combined.groupBy("blob").agg(
        F.min("holder").alias("holder"), concat(*pending_flags).alias("due")
    )
    distinct_paths = paths.select("blob", "holder").distinct()
    return stored(
        distinct_paths.join(
            representatives.hint("merge"), ["blob", "holder"], "left"
        ).fillna("0" * len(rules), ["due"])
    )


def _scan_and_record(
    hashed_texts: DataFrame, work: DataFrame, ledger: Table, rules: list[SecretRule]
) -> tuple[int, int]:
    """Run the pending scans, append the results to the ledger, and return the blob and pair counts.

    Most rows share the same mask: all rules on a first run, none on later runs, one rule after an edit. Only rows with
    a different mask are joined to the texts, which avoids shuffling already scanned history for a few new blobs.
    """
    mask_counts = stored(work.groupBy("due").count())
    if mask_counts.filter(col("due").contains("1")).isEmpty():
        return 0, 0
    default_mask = mask_counts.orderBy(desc("count"), "due").first()["due"]
    with_masks = sparse_join(
        hashed_texts, work.filter(col("due") != default_mask), ["blob", "holder"]
    )
    pending = (
        with_masks.fillna(default_mask, ["due"])
        .filter(col("due").contains("1"))
        .select("blob", "due", "text")
    )
    scanned = pending.mapInArrow(partial(_scanned, rules), LEDGER).dropDuplicates(
        ["blob"]
    )
    observation = Observation()
    blob_count = ledger.append(
        scanned.observe(observation, F.sum(size("rule_versions")).alias("pairs"))
    )
    return blob_count, observation.get["pairs"]


def _get_active_findings(
    ledger_entries: DataFrame, rules: list[SecretRule]
) -> DataFrame:
    """Return the ``findings`` of each ``blob`` that matches the given rules, excluding those from retired rules."""
    rule_index = (
        array_position(lit([rule.version for rule in rules]), col("rule_version")).cast(
            "int"
        )
        - 1
    )
    spans = (
        ledger_entries.select("blob", inline("found"))
        .withColumn("rule", rule_index)
        .filter("rule >= 0")
    )
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))
    findings = transform(
        sorted_spans,
        lambda span: struct(kinds[span["rule"]], span["start"], span["end"]),
    )
    return spans.groupBy("blob").agg(findings.cast(FINDINGS).alias("findings"))


def _scanned(
    rules: list[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rule_versions = pa.array([rule.version for rule in rules])
    spans_type = pa.list_(
        pa.struct({"rule_version": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
        pending_mask = (
            np.frombuffer("".join(batch["due"].to_pylist()).encode(), "S1").reshape(
                len(batch), -1
            )
            == b"1"
        )
        findings = [[] for _ in range(len(batch))]
        for rule, version, row_indices in zip(
            rules, rule_versions.to_pylist(), map(np.flatnonzero, pending_mask.T)
        ):
            for row, start, end in rule.find(batch["text"].take(row_indices)):
                findings[row_indices[row]].append((version, start, end))
        applied_versions = pa.ListArray.from_arrays(
            np.append(0, pending_mask.sum(1).cumsum()),
            rule_versions.take(pending_mask.nonzero()[1]),
        )
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "rule_versions": applied_versions,
                "found": pa.array(findings, spans_type),
            }
        )
