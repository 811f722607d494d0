"""Row-level audits of release candidates: duplicate keys, changes since the last submission, provenance."""

from pyspark.sql import DataFrame

from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    named_struct,
    explode_structs,
)
from thermogate.operators.metrics import join_counts
from thermogate.operators.verification import explode_manifest_entries
from thermogate.schemas import CURATED, PHYSICAL_KEY

_VALUE_COLUMNS = [name for name in CURATED if name != "record_id"]
_ROW_SALT_COLUMNS = ("record_id", *PHYSICAL_KEY)


def find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return each candidate's duplicate record ids with total and distinct row counts. Ids are not normalized."""
    distinct_rows = (
        rows.filter("record_id IS NOT NULL").groupBy("candidate_id", *CURATED).count()
    )
    return (
        distinct_rows.groupBy("candidate_id", "record_id")
        .agg(*alias_columns(copies="sum(count)", distinct_rows="count(*)"))
        .filter("copies > 1")
    )


def find_resubmissions(candidates: DataFrame) -> DataFrame:
    """Return the candidates that have a predecessor in their batch, ordering by creation time and then id.

    The window is applied within each day and then across days, so no task sorts a whole batch.
    """
    with_day = candidates.selectExpr(
        "batch_id", "candidate_id", "created_at", "date(created_at) AS day"
    )
    cross_day_lag = (
        with_day.groupBy("batch_id", "day")
        .agg(*alias_columns(last="max(struct(created_at, candidate_id)).candidate_id"))
        .selectExpr(
            "batch_id",
            "day",
            "lag(last) OVER (PARTITION BY batch_id ORDER BY day) AS from_earlier_day",
        )
    )
    same_day_lag = with_columns(
        with_day,
        from_same_day="lag(candidate_id) OVER (PARTITION BY batch_id, day ORDER BY created_at, candidate_id)",
    )
    return (
        same_day_lag.join(cross_day_lag, ["batch_id", "day"])
        .selectExpr(
            "candidate_id",
            "coalesce(from_same_day, from_earlier_day) AS previous_candidate_id",
        )
        .filter("previous_candidate_id IS NOT NULL")
    )


def diff_resubmissions(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the record ids added, removed or changed since the previous candidate, comparing rows as multisets."""
    pair_columns = ("candidate_id", "previous_candidate_id")
    pair_members = find_resubmissions(candidates).selectExpr(
        *pair_columns,
        explode_structs(
            [
                named_struct(member="candidate_id", is_new="true"),
                named_struct(member="previous_candidate_id", is_new="false"),
            ]
        ),
    )
    member_rows = with_columns(
        rows.withColumnRenamed("candidate_id", "member"),
        record_id="coalesce(record_id, '')",
    )
    row_counts = (
        lookup(
            member_rows, pair_members, ["member"], "inner", spread_by=_ROW_SALT_COLUMNS
        )
        .groupBy(*pair_columns, "record_id", *_VALUE_COLUMNS)
        .agg(*alias_columns(before="count_if(NOT is_new)", after="count_if(is_new)"))
    )
    counts_by_id = row_counts.groupBy(*pair_columns, "record_id").agg(
        *alias_columns(
            old_rows="sum(before)",
            new_rows="sum(after)",
            differs="bool_or(before != after)",
        )
    )
    change_expr = first_matching_code(
        {"ADDED": "old_rows = 0", "REMOVED": "new_rows = 0"}, "CHANGED"
    )
    return counts_by_id.filter("differs").selectExpr(
        "candidate_id",
        "record_id",
        "previous_candidate_id",
        f"{change_expr} AS change",
        "old_rows",
        "new_rows",
    )


def audit_provenance(
    candidates: DataFrame, rows: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Check each row's source reference against its batch's trusted manifest and count the findings per candidate."""
    manifest_entries = (
        explode_manifest_entries(manifests)
        .groupBy("batch_id", *alias_columns(source_object="object_uri"))
        .agg(*alias_columns(claims="collect_set(struct(sha256, records))"))
    )
    trusted_sources = lookup(
        candidates.select("candidate_id", "batch_id"),
        manifest_entries,
        ["batch_id"],
        "inner",
        spread_by=["candidate_id"],
    )
    finding_conditions = {
        "unknown_object": "claims IS NULL",
        "wrong_digest": "array_contains(claims.sha256, source_sha256) IS NOT TRUE",
        "invented_row": (
            "exists(claims, claim -> claim.sha256 = source_sha256 AND source_row >= 1 AND source_row <= claim.records)"
            " IS NOT TRUE"
        ),
        "traced": "true",
    }
    joined = lookup(
        rows,
        trusted_sources.drop("batch_id"),
        ["candidate_id", "source_object"],
        "left",
        spread_by=_ROW_SALT_COLUMNS,
    )
    finding_counts = (
        with_columns(joined, finding=first_matching_code(finding_conditions))
        .groupBy("candidate_id")
        .agg(
            *alias_columns(
                **{
                    finding: f"count_if(finding = '{finding}')"
                    for finding in finding_conditions
                }
            )
        )
    )
    duplicate_key_counts = (
        rows.filter("source_object IS NOT NULL AND source_row IS NOT NULL")
        .groupBy("candidate_id", *PHYSICAL_KEY)
        .count()
        .groupBy("candidate_id")
        .agg(*alias_columns(reused_keys="count_if(count > 1)"))
    )
    return join_counts(
        candidates.select("candidate_id"),
        ["candidate_id"],
        finding_counts,
        duplicate_key_counts,
    )
