"""The dataset catalog: validation, lookups, and a persistent store that is updated on resubmission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.execution import lookup
from thermogate.functions.columns import (
    all_matching_codes,
    with_columns,
    alias_columns,
    union_by_name,
    text,
)
from thermogate.functions.times import descending_time_key
from thermogate.schemas import CATALOG_ENTRY, TABLES
from thermogate.sources.commits import CommitLog
from thermogate.sources.formats import write_table

_IS_RESTRICTED = "contains(lower(classification), 'restricted')"

_REQUIRED_FIELDS = (
    "dataset_id",
    "title",
    "purpose",
    "owner_name",
    "steward",
    "classification",
    "allowed_use",
    "location_uri",
    "schema_version",
    "quality_report",
)
_DIGEST_FIELDS = ("input_manifest_sha256", "contract_sha256", "code_sha256")
_SHA256_PATTERN = r"\A[0-9a-f]{64}\z"
# Per-field failure conditions, applied in addition to the null check.
_FAILURE_CONDITIONS = {
    **{field: f"{field} = ''" for field in _REQUIRED_FIELDS},
    **{field: f"{field} NOT RLIKE {text(_SHA256_PATTERN)}" for field in _DIGEST_FIELDS},
    "row_count": "row_count < 0",
    # Nulls sort first, so the first element is null if the list is empty or any column lacks the attribute.
    "column_list": " OR ".join(
        f"get(sort_array(column_list.{attribute}), 0) IS NULL"
        for attribute in ("name", "type", "meaning", "nullable")
    ),
}


def validate_entries(entries: DataFrame) -> DataFrame:
    """Validate each entry, adding the names of its ``failed_fields`` and a ``valid`` flag."""
    failure_conditions = {
        field: f"{field} IS NULL OR {_FAILURE_CONDITIONS.get(field, 'false')}"
        for field in sorted(CATALOG_ENTRY)
    }
    return with_columns(
        entries,
        failed_fields=all_matching_codes(failure_conditions),
        valid="failed_fields = ''",
    )


def summarize_entries(entries: DataFrame) -> DataFrame:
    """Return each entry's row count, column names, restricted flag, retention period and location."""
    return entries.selectExpr(
        "dataset_id",
        "row_count",
        "array_join(sort_array(column_list.name), ',') AS column_names",
        f"{_IS_RESTRICTED} AS restricted",
        "int(retention.ttl_days) AS ttl_days",
        "location_uri",
    )


def find_dataset(entries: DataFrame, dataset_id: str) -> DataFrame:
    """Return the dataset's ownership, location and allowed use from each candidate's catalog."""
    return entries.filter(F.col("dataset_id") == dataset_id).selectExpr(
        "candidate_id",
        "title",
        "owner_name",
        "steward",
        "classification",
        "allowed_use",
        "location_uri",
        "row_count",
        "array_size(column_list) AS column_count",
        "retention.ttl_days",
        "provenance.sha256 AS artifact_sha256",
    )


def filter_restricted_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose free-text classification contains 'restricted' (case-insensitive)."""
    return entries.filter(_IS_RESTRICTED).selectExpr(
        "candidate_id",
        "dataset_id",
        "classification",
        "row_count",
        "location_uri",
        "allowed_use",
        "retention.policy AS retention_policy",
        "retention.ttl_days",
    )


def dictionary(entries: DataFrame) -> DataFrame:
    """Build a data dictionary of distinct column descriptions, with candidate counts to highlight rare variants."""
    exploded = entries.selectExpr(
        "candidate_id", "dataset_id", "posexplode(column_list) AS (place, described)"
    )
    description_columns = alias_columns(
        position="place + 1",
        column_name="described.name",
        column_type="described.type",
        meaning="described.meaning",
        unit="described.unit",
        is_nullable="described.nullable",
    )
    return (
        exploded.filter("described IS NOT NULL")
        .groupBy("dataset_id", *description_columns)
        .agg(*alias_columns(candidates="count(DISTINCT candidate_id)"))
    )


class CatalogStore:
    """Persistent catalog with one current entry per batch and dataset. Merges are idempotent and order-independent.

    Every distinct valid entry is kept in the history. A merge appends the new entries and upserts
    the current entry for the affected keys only.
    """

    _KEY = ("batch_id", "dataset_id")
    _ENTRY = {**TABLES["catalog_entries"], "entry_sha256": "string"}
    _OFFER = {"batch_id": "bigint", "created_at": "timestamp_ntz", **_ENTRY}
    _CURRENT = {"batch_id": "bigint", **TABLES["catalog_entries"], "versions": "bigint"}
    _INVALID = {**_ENTRY, "failed_fields": "string"}

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)

    def current(self) -> DataFrame:
        """Return the current entry for each key, with the number of candidates that submitted a valid version."""
        return self._log.read_latest("current", self._CURRENT, self._KEY)

    def invalid(self) -> DataFrame:
        """Return the entries that failed validation, with their failed fields."""
        return self._log.read("invalid", self._INVALID)

    def merge(self, entries: DataFrame, candidates: DataFrame) -> None:
        """Upsert the given candidates' catalog entries. A missing or invalid entry leaves the existing one in place."""
        log = self._log
        validated = with_columns(
            validate_entries(entries),
            entry_sha256=F.sha2(F.to_json(F.struct(*entries.columns)), 256),
        )
        submissions = candidates.select("candidate_id", "batch_id", "created_at")
        valid_entries = lookup(
            validated.filter("valid"),
            submissions,
            ["candidate_id"],
            "inner",
            spread_by=["entry_sha256"],
        )
        history = log.read("offers", self._OFFER)

        def filter_new_entries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            deduplicated = incoming.select(*existing.columns).dropDuplicates(
                ["entry_sha256"]
            )
            return deduplicated.join(existing, "entry_sha256", "left_anti")

        with log.append() as folder:
            write_table(
                filter_new_entries(validated.filter("NOT valid"), self.invalid()),
                f"{folder}/invalid",
            )
            new_entries = write_table(
                filter_new_entries(valid_entries, history), f"{folder}/offers"
            )
            affected_keys = new_entries.select(*self._KEY).distinct()
            existing_entries = lookup(
                history,
                affected_keys,
                self._KEY,
                "left_semi",
                spread_by=["entry_sha256"],
            )
            latest_entries = self._choose(
                union_by_name([new_entries, existing_entries])
            )
            write_table(log.as_revision(latest_entries), f"{folder}/current")

    def _choose(self, entries: DataFrame) -> DataFrame:
        """Select the latest candidate's entry per key, breaking ties by smallest steward, location and row count."""
        tie_breaks = ("steward", "location_uri", "row_count")
        other_columns = [
            name
            for name in TABLES["catalog_entries"]
            if name not in tie_breaks + self._KEY
        ]
        sort_keys = [
            f"{descending_time_key('created_at')} AS age",
            "~candidate_id AS seniority",
            *tie_breaks,
            *other_columns,
        ]
        latest_entries = entries.groupBy(*self._KEY).agg(
            *alias_columns(
                winner=f"min(struct({', '.join(sort_keys)}))",
                versions="count(DISTINCT candidate_id)",
            )
        )
        return latest_entries.select(*self._KEY, "winner.*", "versions").select(
            *self._CURRENT
        )
