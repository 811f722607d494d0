"""Fault injection: temporary copies of passing candidates, each with one fault the quality gate must detect.

Each copy is a set of derived rows with its own id, which also identifies its folder and sources. This
isolates each fault to one copy, leaves the originals unmodified, and lets one gate run evaluate all copies.
"""

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    named_struct,
    text,
    texts,
)
from thermogate.functions.values import normalize_identifier
from thermogate.operators import gate
from thermogate.operators.export import CURATED_FILE
from thermogate.operators.gate import Evidence, Submissions
from thermogate.operators.lineage import filter_completed_events
from thermogate.operators.verification import QA_FILE
from thermogate.schemas import CURATED, PHYSICAL_KEY
from thermogate.sources.storage import PersistFn

CONTROL = "P01"
HOT_VALUE = "P02"
NULL_VALUE = "P03"
REPEATED_ROW = "P04"
NO_STEWARD = "P05"
CHANGED_SOURCE = "P06"
UNRECORDED_OUTPUT = "P07"
LOST_QA_ROW = "P08"
PROBES = {
    CONTROL: "nothing is changed",
    HOT_VALUE: "the first row reads 100.00 degrees",
    NULL_VALUE: "the first row has no temperature",
    REPEATED_ROW: "the first row occurs twice",
    NO_STEWARD: "the curated dataset has no steward",
    CHANGED_SOURCE: "an archived source has another size and digest",
    UNRECORDED_OUTPUT: "lineage does not record the curated output",
    LOST_QA_ROW: "a row with a reference measurement is gone",
}

_ROW_PROBES = (
    f"array({texts([CONTROL, HOT_VALUE, NULL_VALUE, REPEATED_ROW, LOST_QA_ROW])})"
)
_ORIGINAL_ID_EXPR = "split_part(candidate_id, ':', 1)"
_PROBE_ID_EXPR = "split_part(candidate_id, ':', 2)"
_IS_CURATED_ENTRY = f"dataset_id = {text(CURATED_FILE.dataset_id)}"


def _replicate_per_probe(
    rows: DataFrame, probes_expr: str = f"array({texts(PROBES)})"
) -> DataFrame:
    """Replicate each row per ``probe_id``, adding a ``copy_id`` built from the candidate and probe ids."""
    return with_columns(
        rows.selectExpr("*", f"explode({probes_expr}) AS probe_id"),
        copy_id="concat(candidate_id, ':', probe_id)",
    )


def _select_targets(submissions: Submissions, passing_results: DataFrame) -> DataFrame:
    """Return the passing candidates with the record ids and source object targeted for fault injection."""
    first_record_ids = submissions.candidate_rows.groupBy("candidate_id").agg(
        *alias_columns(first_id="min(record_id)")
    )
    first_qa_ids = submissions.qa_reference.groupBy("batch_id").agg(
        *alias_columns(first_qa_id=f"min({normalize_identifier('record_id')})")
    )
    sources = submissions.trusted_manifests.selectExpr(
        "batch_id",
        "folder_uri AS source_folder",
        "objects",
        f"IF(array_contains(objects.key, {text(QA_FILE)}), {text(QA_FILE)}, array_min(objects.key)) AS changed_key",
    )
    candidates = submissions.candidate_manifests.select(
        "candidate_id", "batch_id", "folder_uri"
    )
    passing_candidates = candidates.join(
        passing_results, "candidate_id", "left_semi"
    ).join(first_record_ids, "candidate_id", "left")
    batches = sources.join(first_qa_ids, "batch_id", "left")
    return lookup(
        passing_candidates, batches, ["batch_id"], "left", spread_by=["candidate_id"]
    )


def _join_targets(
    evidence: DataFrame,
    targets: DataFrame,
    on: str,
    spread_by: list[str],
    *columns: str,
) -> DataFrame:
    projected_targets = targets.select(*dict.fromkeys([on, "candidate_id", *columns]))
    return lookup(evidence, projected_targets, [on], "inner", spread_by=spread_by)


def _inject_row_faults(rows: DataFrame, targets: DataFrame) -> DataFrame:
    rows_with_targets = _join_targets(
        rows,
        targets,
        "candidate_id",
        ["record_id", *PHYSICAL_KEY],
        "first_id",
        "first_qa_id",
    )
    probes_expr = f"IF({normalize_identifier('record_id')} = first_qa_id, array_remove({_ROW_PROBES}, '{LOST_QA_ROW}'), {_ROW_PROBES})"
    copies = _replicate_per_probe(
        rows_with_targets,
        f"IF(record_id = first_id, array_append({probes_expr}, '{REPEATED_ROW}'), {probes_expr})",
    )
    temperature_expr = f"CASE probe_id WHEN '{HOT_VALUE}' THEN 100.00 WHEN '{NULL_VALUE}' THEN NULL ELSE temperature_c END"
    modified_rows = with_columns(
        copies,
        temperature_c=f"IF(record_id = first_id, {temperature_expr}, temperature_c)",
    )
    return modified_rows.selectExpr("copy_id AS candidate_id", *CURATED)


def _inject_catalog_faults(entries: DataFrame, targets: DataFrame) -> DataFrame:
    copies = _replicate_per_probe(
        _join_targets(entries, targets, "candidate_id", ["dataset_id", "location_uri"])
    )
    steward_expr = (
        f"IF(probe_id = '{NO_STEWARD}' AND {_IS_CURATED_ENTRY}, NULL, steward)"
    )
    return with_columns(copies, candidate_id="copy_id", steward=steward_expr).drop(
        "probe_id", "copy_id"
    )


def _inject_lineage_faults(events: DataFrame, targets: DataFrame) -> DataFrame:
    outputs = with_columns(
        filter_completed_events(events).selectExpr("event_type", "inline(outputs)"),
        folder_uri="namespace",
    )
    copies = _replicate_per_probe(
        _join_targets(
            outputs.select("event_type", "folder_uri", "name").distinct(),
            targets,
            "folder_uri",
            ["name"],
        )
    )
    return copies.filter(
        f"NOT (probe_id = '{UNRECORDED_OUTPUT}' AND name = {text(CURATED_FILE.name)})"
    ).selectExpr(
        "event_type",
        f"array({named_struct(namespace='copy_id', name='name')}) AS outputs",
    )


def _inject_inventory_faults(inventory: DataFrame, targets: DataFrame) -> DataFrame:
    manifest_objects = with_columns(
        targets.selectExpr(
            "candidate_id",
            "source_folder",
            "changed_key",
            "explode(array_distinct(objects.key)) AS key",
        ),
        artifact_uri="source_folder || '/' || key",
    )
    stored_objects = inventory.select("artifact_uri", "size_bytes", "sha256")
    is_target = f"probe_id = '{CHANGED_SOURCE}' AND key = changed_key"
    return _replicate_per_probe(
        lookup(
            manifest_objects,
            stored_objects,
            ["artifact_uri"],
            "inner",
            spread_by=["candidate_id"],
        )
    ).selectExpr(
        "copy_id || '/' || key AS artifact_uri",
        f"IF({is_target}, size_bytes + 1, size_bytes) AS size_bytes",
        f"IF({is_target}, sha2(sha256, 256), sha256) AS sha256",
    )


def _measure_copies(
    submissions: Submissions, targets: DataFrame, contract: Contract, persist: PersistFn
) -> DataFrame:
    """Compute gate statistics for each copy. Probes that do not modify rows reuse the control's statistics."""
    candidates = _replicate_per_probe(targets, _ROW_PROBES).selectExpr(
        "copy_id AS candidate_id", "batch_id"
    )
    rows = persist(_inject_row_faults(submissions.candidate_rows, targets))
    row_probe_stats = gate.measure(
        candidates, rows, submissions.qa_reference, contract, persist
    )
    unchanged_row_probes = texts(
        [CONTROL, NO_STEWARD, CHANGED_SOURCE, UNRECORDED_OUTPUT]
    )
    copy_stats = _replicate_per_probe(
        with_columns(
            row_probe_stats, candidate_id=_ORIGINAL_ID_EXPR, measured_as=_PROBE_ID_EXPR
        ),
        f"IF(measured_as = '{CONTROL}', array({unchanged_row_probes}), array(measured_as))",
    )
    return copy_stats.selectExpr(
        "copy_id AS candidate_id", "digest", *gate.STATISTIC_COLUMNS
    )


def _inject_evidence_faults(
    evidence: Evidence, targets: DataFrame, copy_stats: DataFrame
) -> Evidence:
    """Build evidence for each copy. Declared digests and row counts match its rows, isolating the injected fault."""
    copies = _replicate_per_probe(targets).selectExpr(
        "copy_id AS candidate_id",
        "copy_id AS batch_id",
        "copy_id AS folder_uri",
        "objects",
    )
    content_metadata = copy_stats.selectExpr(
        "candidate_id", "digest AS content_sha256", "row_count AS real_count"
    )
    entries = _inject_catalog_faults(evidence.catalog_entries, targets)
    entries_with_counts = lookup(
        entries,
        content_metadata,
        ["candidate_id"],
        "inner",
        spread_by=["dataset_id", "location_uri"],
    )
    return Evidence(
        candidate_manifests=copies.join(content_metadata, "candidate_id"),
        catalog_entries=with_columns(
            entries_with_counts,
            row_count=f"IF({_IS_CURATED_ENTRY}, real_count, row_count)",
        ),
        lineage_events=_inject_lineage_faults(evidence.lineage_events, targets),
        trusted_manifests=copies,
        artifact_inventory=_inject_inventory_faults(
            evidence.artifact_inventory, targets
        ),
    )


def run_probes(
    submissions: Submissions, persist: PersistFn, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Run every probe on each candidate that passes the quality gate and return the gate results."""
    targets = persist(
        _select_targets(
            submissions,
            gate.evaluate_submissions(submissions, contract, persist).filter(
                "decision = 'PASS'"
            ),
        )
    )
    copy_stats = persist(_measure_copies(submissions, targets, contract, persist))
    fault_map_entries = ", ".join(
        f"{text(probe)}, {text(fault)}" for probe, fault in PROBES.items()
    )
    return gate.evaluate_evidence(
        copy_stats, _inject_evidence_faults(submissions, targets, copy_stats), contract
    ).selectExpr(
        f"bigint({_ORIGINAL_ID_EXPR}) AS candidate_id",
        f"{_PROBE_ID_EXPR} AS probe_id",
        f"map({fault_map_entries})[probe_id] AS fault",
        f"probe_id = '{CONTROL}' AND decision = 'PASS' AS eligible_for_review",
        "* EXCEPT (candidate_id)",
    )
