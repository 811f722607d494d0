"""Verify delivered objects and staged records against trusted manifests. A null expected value never matches."""

from pyspark.sql import DataFrame

from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    texts,
)
from thermogate.operators.curation import cast_envelopes
from thermogate.sources.records import measure_objects

# The four objects required in every delivery.
CSV_SOURCE = "observations_a.csv"
JSON_SOURCE = "observations_b.jsonl"
QA_FILE = "qa_reference.csv"
REGISTRY_FILE = "sensors.csv"
EXPECTED_KEYS = (CSV_SOURCE, JSON_SOURCE, QA_FILE, REGISTRY_FILE)

_OBJECT_STATUS_RULES = {
    "UNLISTED": "listed IS NOT TRUE",
    "MISSING": "stored IS NOT TRUE",
    "INPUT_INTEGRITY": "NOT (bytes_ok AND sha256_ok)",
    "ROW_COUNT": "NOT records_ok",
}
_INTEGRITY_CHECK_COLUMNS = {
    "bytes_ok": "size_bytes",
    "sha256_ok": "sha256",
    "records_ok": "records",
}


def _common_value_expr(column: str) -> str:
    """Build an aggregate expression for the value shared by all rows in a group, or null if any is null or differs."""
    return f"IF(count({column}) = count(*) AND min({column}) = max({column}), min({column}), NULL)"


def select_raw_objects(objects: DataFrame, *object_keys: str) -> DataFrame:
    """Return the objects in the raw area, optionally filtered to ``object_keys``."""
    raw_objects = objects.filter("area = 'raw'")
    return (
        raw_objects.filter(f"object_key IN ({texts(object_keys)})")
        if object_keys
        else raw_objects
    )


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with its URI and expected size, digest and record count."""
    return manifests.selectExpr("batch_id", "folder_uri", "inline(objects)").selectExpr(
        "batch_id",
        "key AS object_key",
        "concat(folder_uri, '/', key) AS object_uri",
        "bytes AS size_bytes",
        "sha256",
        "records",
    )


def _aggregate_expected_values(manifests: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate manifest entries into one row of expected values per key.

    An object listed more than once must match every entry, so conflicting values become null.
    """
    expected_exprs = {
        f"claimed_{column}": _common_value_expr(column)
        for column in _INTEGRITY_CHECK_COLUMNS.values()
    }
    entries = explode_manifest_entries(manifests).filter("object_key IS NOT NULL")
    return entries.groupBy(*group_keys).agg(
        *alias_columns(listed="count(*) > 0", **expected_exprs)
    )


def _with_verification_status(comparison: DataFrame) -> DataFrame:
    checks = {
        check: f"IF(listed AND stored, coalesce({column} = claimed_{column}, false), NULL)"
        for check, column in _INTEGRITY_CHECK_COLUMNS.items()
    }
    return with_columns(
        comparison, **checks, status=first_matching_code(_OBJECT_STATUS_RULES, "OK")
    )


def check_key_sets(manifests: DataFrame) -> DataFrame:
    """Report missing, unexpected and duplicate object keys per manifest. ``ok`` is true if there are none."""
    expected_keys_expr = f"array({texts(sorted(EXPECTED_KEYS))})"
    key_diffs = with_columns(
        manifests,
        listed="sort_array(coalesce(transform(objects, entry -> coalesce(entry.key, '(null)')), array()))",
        missing=f"array_except({expected_keys_expr}, listed)",
        unexpected=f"array_except(listed, {expected_keys_expr})",
        repeated="array_distinct(filter(listed, (key, place) -> key = get(listed, place - 1)))",
    )
    return key_diffs.selectExpr(
        "batch_id",
        *(
            f"array_join({column}, ';') AS {column}_keys"
            for column in ("missing", "unexpected", "repeated")
        ),
        f"listed = {expected_keys_expr} AS ok",
    )


def _compare_with_manifests(
    measured_objects: DataFrame, manifests: DataFrame
) -> DataFrame:
    join_keys = ["batch_id", "object_key"]
    actual_exprs = {
        column: _common_value_expr(column)
        for column in _INTEGRITY_CHECK_COLUMNS.values()
    }
    actual_values = measured_objects.groupBy(*join_keys).agg(
        *alias_columns(stored="count(*) > 0", **actual_exprs)
    )
    return _with_verification_status(
        actual_values.join(
            _aggregate_expected_values(manifests, *join_keys), join_keys, "full"
        )
    )


def verify_objects(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the status of every stored or expected object in the delivered batches, without shuffling contents."""
    delivered_batches = select_raw_objects(objects).select("batch_id").distinct()
    comparison = _compare_with_manifests(
        measure_objects(select_raw_objects(objects)), manifests
    )
    object_statuses = lookup(
        comparison,
        delivered_batches,
        ["batch_id"],
        "left_semi",
        spread_by=["object_key"],
    )
    return object_statuses.select(
        "batch_id", "object_key", "status", *_INTEGRITY_CHECK_COLUMNS
    )


def verify_each_object(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add size, digest, record count and ``status`` to each object independently, even if its batch is incomplete."""
    join_keys = ["batch_id", "object_key"]
    measured_objects = with_columns(measure_objects(objects), stored="true")
    return _with_verification_status(
        lookup(
            measured_objects,
            _aggregate_expected_values(manifests, *join_keys),
            join_keys,
            "left",
            spread_by=["object_uri"],
        )
    )


def probe_tampering(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Test tamper detection by verifying each valid object and a same-size copy with its first byte modified."""
    flipped_byte_expr = "unhex(lpad(hex(int(conv(hex(substr(content_bytes, 1, 1)), 16, 10)) ^ 1), 2, '0'))"
    variants = with_columns(
        select_raw_objects(objects)
        .filter("length(content_bytes) > 0")
        .selectExpr("*", "explode(array(false, true)) AS tampered"),
        content_bytes=f"IF(tampered, concat({flipped_byte_expr}, substr(content_bytes, 2)), content_bytes)",
    )
    results = (
        verify_each_object(variants, manifests)
        .groupBy("object_uri")
        .agg(
            *alias_columns(
                sound="bool_or(NOT tampered AND status = 'OK')",
                original_sha256="min_by(sha256, tampered)",
                tampered_sha256="max_by(sha256, tampered)",
                tampered_status="max_by(status, tampered)",
            )
        )
    )
    return with_columns(
        results.filter("sound").drop("sound"),
        detected="tampered_status = 'INPUT_INTEGRITY'",
    )


def verify_batches(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Accept or reject each delivered batch as a whole, reporting the first matching rejection reason."""
    return verify_measured_batches(
        measure_objects(select_raw_objects(objects)), manifests
    )


def verify_measured_batches(
    measured_objects: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Verify batches as in ``verify_batches``, using precomputed object sizes, digests and record counts."""
    batch_stats = (
        _compare_with_manifests(measured_objects, manifests)
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                delivered="bool_or(stored)",
                altered="bool_or(status IN ('MISSING', 'INPUT_INTEGRITY'))",
                miscounted="bool_or(status = 'ROW_COUNT')",
                observations=f"sum(IF(object_key IN ({texts([CSV_SOURCE, JSON_SOURCE])}), records, 0))",
            )
        )
    )
    status_rules = {
        "NO_MANIFEST": "ok IS NULL",
        "KEY_SET": "NOT ok",
        "INPUT_INTEGRITY": "altered",
        "ROW_COUNT": "miscounted",
    }
    return (
        batch_stats.filter("delivered")
        .join(check_key_sets(manifests), "batch_id", "left")
        .selectExpr(
            "batch_id",
            f"{first_matching_code(status_rules, 'VERIFIED')} AS status",
            "IF(status = 'VERIFIED', observations, NULL) AS observation_rows",
        )
    )


def audit_staged_records(envelopes: DataFrame, manifests: DataFrame) -> DataFrame:
    """Check that staging preserved each source object's digest, record count and row numbers (1 to that count).

    Row numbers are aggregated into bitmaps to detect duplicates exactly without shuffling the rows.
    Each bitmap is a single bigint, because Spark would fall back to sort-based aggregation for wider ones.
    """
    block_stats = (
        with_columns(cast_envelopes(envelopes), block="shiftright(source_row, 6)")
        .groupBy("source_object", "source_sha256", "block")
        .agg(
            *alias_columns(
                envelopes="count(*)",
                unparsed="count_if(NOT parsed)",
                ordinals="coalesce(bit_count(bit_or(shiftleft(1L, int(source_row & 63)))), 0)",
                lowest="min(source_row)",
                highest="max(source_row)",
            )
        )
    )
    staged_stats = block_stats.groupBy("source_object").agg(
        *alias_columns(
            records="sum(envelopes)",
            parse_failures="sum(unparsed)",
            sha256=_common_value_expr("source_sha256"),
            gapless="min(lowest) = 1 AND max(highest) = sum(envelopes) AND sum(ordinals) = sum(envelopes)",
        )
    )
    expected_values = _aggregate_expected_values(
        manifests, "object_uri"
    ).withColumnRenamed("object_uri", "source_object")
    status_rules = {
        "UNLISTED": "listed IS NULL",
        "INPUT_INTEGRITY": "(sha256 = claimed_sha256) IS NOT TRUE",
        "ROW_COUNT": "(records = claimed_records) IS NOT TRUE",
        "ORDINALS": "NOT gapless",
    }
    return staged_stats.join(expected_values, "source_object", "left").selectExpr(
        "source_object",
        "records",
        "parse_failures",
        f"{first_matching_code(status_rules, 'OK')} AS status",
    )


def check_archived_sources(manifests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Flag each manifest entry as ``intact`` if its object is still stored with the expected size and digest."""
    stored_objects = inventory.selectExpr(
        "artifact_uri AS object_uri",
        "size_bytes AS stored_bytes",
        "sha256 AS stored_sha256",
    )
    return (
        explode_manifest_entries(manifests)
        .join(stored_objects, "object_uri", "left")
        .selectExpr(
            "batch_id",
            "object_uri",
            "(size_bytes = stored_bytes AND sha256 = stored_sha256) IS TRUE AS intact",
        )
    )
