"""Consumer-side verification of published releases and release candidates."""

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import split_by_bloom_filter
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    named_struct,
    union_by_name,
    text,
    texts,
)
from thermogate.functions.json_text import (
    variant_integer,
    variant_number,
    variant_text,
    with_json_object,
)
from thermogate.operators import metrics, qa
from thermogate.operators.candidate_quality import with_limit_counts
from thermogate.operators.descriptions import DATASETS
from thermogate.operators.export import ARTIFACTS, CURATED_FILE, UNPUBLISHED, subfolder
from thermogate.operators.retention import DRY_RUN
from thermogate.schemas import CURATED, RESTRICTED_COLUMNS
from thermogate.sources.parquet_objects import inspect_parquet, read_parquet_objects
from thermogate.sources.storage import PersistFn, retain

RELEASE_MANIFEST = "release_manifest.json"
RELEASED_DATA = f"artifacts/{CURATED_FILE.name}"

_MANIFEST_SCHEMA = "artifacts array<struct<key: string, name: variant, bytes: variant, sha256: variant, rows: variant>>"
_OBJECT_KEY_COLUMNS = ["batch_id", "object_key"]
_RESIDUAL_RULES = (metrics.TIMELINESS, metrics.COVERAGE, metrics.AGREEMENT)


def _parse_manifest_entries(objects: DataFrame) -> DataFrame:
    """Parse each release's manifest entries. Release data is one file with a fixed key, or part files sharing a name."""
    manifests = objects.filter(
        f"area = 'release' AND object_key = {text(RELEASE_MANIFEST)}"
    ).selectExpr("batch_id", "string(content_bytes) AS document")
    entries_expr = f"IF(object IS NULL, NULL, from_json(document, {text(_MANIFEST_SCHEMA)}).artifacts)"
    header_expr = (
        "from_json(document, 'release_id variant, batch_id variant') AS heading"
    )
    is_data = f"entry.key = {text(RELEASED_DATA)} OR {variant_text('entry.name')} = {text(CURATED_FILE.name)}"
    return (
        with_json_object(manifests, "document", ["release_id"], "object")
        .selectExpr(
            "batch_id", header_expr, f"posexplode({entries_expr}) AS (position, entry)"
        )
        .selectExpr(
            "batch_id",
            "position",
            "entry.key AS object_key",
            f"{variant_number('entry.bytes')} AS claimed_bytes",
            f"{variant_text('entry.sha256')} AS claimed_sha256",
            f"{variant_number('entry.rows')} AS claimed_rows",
            "entry.rows IS NOT NULL AND NOT is_variant_null(entry.rows) AS claims_rows",
            f"({is_data}) IS TRUE AS is_data",
            f"{variant_text('heading.release_id')} AS release_id",
            f"{variant_integer('heading.batch_id')} AS claimed_batch_id",
        )
    )


def inspect_artifacts(objects: DataFrame, persist: PersistFn = retain) -> DataFrame:
    """Return one row per release manifest entry, with expected and actual values and the verification ``result``.

    Artifacts are discovered through the manifest only. Each listed object's size and digest are
    computed before the join, so file contents are not shuffled.
    """
    manifest_entries = persist(_parse_manifest_entries(objects))
    prefiltered, _ = split_by_bloom_filter(
        objects.filter("area = 'release'"), manifest_entries, _OBJECT_KEY_COLUMNS
    )
    file_stats = with_columns(
        prefiltered, parquet=inspect_parquet("content_bytes")
    ).selectExpr(
        *_OBJECT_KEY_COLUMNS,
        "length(content_bytes) AS bytes",
        "sha2(content_bytes, 256) AS sha256",
        "parquet.rows",
        "parquet",
    )
    failure_conditions = {
        "MISSING": "bytes IS NULL",
        "SIZE": "NOT bytes <=> claimed_bytes",
        "DIGEST": "NOT sha256 <=> claimed_sha256",
        "ROWS": "claims_rows AND (rows = claimed_rows) IS NOT TRUE",
    }
    return with_columns(
        manifest_entries.join(file_stats, _OBJECT_KEY_COLUMNS, "left"),
        result=first_matching_code(failure_conditions, "PASS"),
    ).drop("claims_rows")


def check_artifacts(objects: DataFrame, persist: PersistFn = retain) -> DataFrame:
    """Return the verification log: the output of ``inspect_artifacts`` without the columns used only for loading."""
    return inspect_artifacts(objects, persist).drop(
        "parquet", "is_data", "claimed_batch_id"
    )


def summarize_releases(objects: DataFrame, verification_log: DataFrame) -> DataFrame:
    """Aggregate the ``check_artifacts`` log into one status per release."""
    release_objects = objects.filter("area = 'release'").selectExpr(
        "batch_id", f"object_key = {text(RELEASE_MANIFEST)} AS is_manifest"
    )
    releases = (
        union_by_name(
            [
                release_objects,
                verification_log.select("batch_id", "object_key", "result"),
            ]
        )
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                has_manifest="bool_or(is_manifest)",
                listed="count(result)",
                failures="count_if(result != 'PASS')",
                # The set is bounded: all keys come from one manifest, which already fits in a single value.
                failed="sort_array(collect_set(IF(result != 'PASS', object_key, NULL)))",
            )
        )
    )
    status_expr = first_matching_code(
        {
            "NO_MANIFEST": "NOT has_manifest",
            "BAD_MANIFEST": "listed = 0",
            "FAIL": "failures > 0",
        },
        "PASS",
    )
    return releases.selectExpr(
        "batch_id",
        f"{status_expr} AS status",
        "listed",
        "array_join(failed, ';') AS failed_keys",
    )


def _with_schema_status(files: DataFrame) -> DataFrame:
    type_map_entries = ", ".join(
        f"{text(name)}, {text(dtype.removesuffix('_ntz'))}"
        for name, dtype in CURATED.items()
    )
    expected_type_expr = f"try_element_at(map({type_map_entries}), found.name)"
    return with_columns(
        files,
        names_match=f"parquet.columns.name = array({texts(CURATED)})",
        types_match=f"forall(parquet.columns, found -> (found.type = {expected_type_expr}) IS NOT FALSE)",
        has_forbidden=f"arrays_overlap(parquet.columns.name, array({texts(RESTRICTED_COLUMNS)}))",
        status=first_matching_code(
            {
                "UNREADABLE": "names_match IS NULL",
                "PASS": "names_match AND types_match",
            },
            "FAIL",
        ),
    )


def check_released_schemas(objects: DataFrame) -> DataFrame:
    """Validate each released data file's schema against the allowlist. ``RELEASED_DATA`` need not be in the manifest."""
    parquet_files = objects.filter(
        "area = 'release' AND endswith(object_key, '.parquet')"
    )
    file_metadata = with_columns(
        parquet_files, parquet=inspect_parquet("content_bytes")
    ).drop("content_bytes")
    data_entries = (
        _parse_manifest_entries(objects)
        .filter("is_data")
        .select(*_OBJECT_KEY_COLUMNS, "is_data")
        .distinct()
    )
    data_files = file_metadata.join(data_entries, _OBJECT_KEY_COLUMNS, "left").filter(
        f"is_data OR object_key = {text(RELEASED_DATA)}"
    )
    return _with_schema_status(data_files).select(
        "object_uri", "names_match", "types_match", "has_forbidden", "status"
    )


def validate_releases(objects: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Derive each release's ``status`` from ``inspect_artifacts``: LOADED, or the first reason to reject it entirely."""
    data_checks = _with_schema_status(artifacts.filter("is_data")).groupBy("batch_id")
    data_checks = data_checks.agg(
        *alias_columns(
            readable="bool_and(parquet.valid IS TRUE)",
            allowed="bool_and(status = 'PASS')",
        )
    )
    failure_conditions = {
        "NO_MANIFEST": "status = 'NO_MANIFEST'",
        "BAD_MANIFEST": "status = 'BAD_MANIFEST'",
        "DAMAGED": "status = 'FAIL'",
        "NO_DATA": "readable IS NULL",
        "UNREADABLE": "NOT readable",
        "SCHEMA": "NOT allowed",
    }
    release_summary = summarize_releases(objects, artifacts).join(
        data_checks, "batch_id", "left"
    )
    return release_summary.selectExpr(
        "batch_id",
        f"{first_matching_code(failure_conditions, 'LOADED')} AS status",
        "failed_keys",
    )


def read_released_rows(objects: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Read the data files listed by ``inspect_artifacts``. A file modified since verification raises an error.

    If a release is not stored under a numeric batch id, the id is taken from its manifest.
    """
    data_files = (
        artifacts.filter("is_data")
        .select(*_OBJECT_KEY_COLUMNS, "sha256", "release_id", "claimed_batch_id")
        .distinct()
    )
    checksum_matches = "sha2(content_bytes, 256) = sha256"
    contents = with_columns(
        objects.filter("area = 'release'").join(data_files, _OBJECT_KEY_COLUMNS),
        content=f"IF({checksum_matches}, content_bytes, raise_error(object_uri || ' changed after it was verified'))",
        batch_id="coalesce(try_cast(batch_id AS BIGINT), claimed_batch_id)",
    )
    return read_parquet_objects(
        contents.select("batch_id", "release_id", "content"), CURATED
    )


def check_candidates(
    candidates: DataFrame,
    rows: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    qa_reference: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    persist: PersistFn = retain,
) -> DataFrame:
    """Report nine independent file and metadata checks per candidate. A check fails if its input is missing."""
    manifest_entries = candidates.selectExpr(
        "candidate_id",
        "folder_uri",
        f"{subfolder(candidates)} AS own",
        "inline(artifacts)",
    )
    files = manifest_entries.selectExpr(
        "candidate_id",
        "name",
        "folder_uri || '/' || name || own AS artifact_uri",
        "sha256 AS claimed",
    )
    checksum_matches = "(claimed = sha256) IS TRUE"
    hash_checks = {
        f"{artifact.name.partition('.')[0]}_hash": f"bool_and(IF(name = {text(artifact.name)}, {checksum_matches}, NULL))"
        for artifact in ARTIFACTS
    }
    hash_results = (
        files.join(inventory, "artifact_uri", "left")
        .groupBy("candidate_id")
        .agg(*alias_columns(**hash_checks))
    )
    candidate_stats = metrics.join_counts(
        with_limit_counts(candidates, rows, contract).join(
            hash_results, "candidate_id", "left"
        ),
        ["candidate_id"],
        catalog.groupBy("candidate_id").agg(*alias_columns(catalogued="count(*)")),
        qa.count_matches(candidates, rows, qa_reference, persist),
    )
    output_count_expr = " + ".join(
        f"CAST(reconciliation.{artifact.count} AS DECIMAL(20,0))"
        for artifact in ARTIFACTS
    )
    residual_conditions = [
        metrics.meets_threshold_expr(metric, contract.thresholds)
        for metric in metrics.POST_CURATION
        if metric.rule in _RESIDUAL_RULES
    ]
    checks = {
        "catalog_count": f"catalogued = {len(DATASETS)}",
        "publication_status": f"publication_status = {text(UNPUBLISHED)}",
        **{name: name for name in hash_checks},
        "conserved": f"reconciliation.n_raw = {output_count_expr}",
        "acceptance_status": "acceptance_status = 'ALL_PASS'",
        "residual_quality": " AND ".join(residual_conditions),
        "retention_mode": f"retention_mode = {text(DRY_RUN)}",
    }
    result_structs = (
        named_struct(check_name=text(name), result=f"IF({condition}, 'PASS', 'FAIL')")
        for name, condition in checks.items()
    )
    return candidate_stats.selectExpr(
        "candidate_id",
        f"array({', '.join(result_structs)}) AS checks",
        "IF(array_contains(checks.result, 'FAIL'), 'FAIL', 'PASS') AS overall",
    )
