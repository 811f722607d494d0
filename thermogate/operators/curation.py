"""Curation: route each envelope to exactly one of the curated output, the quarantine or the duplicate ledger.

The steps are type casting, key validation, deduplication to one winner per record id, and winner validation.
Deduplication runs before winner validation, so an invalid correction never restores the value it superseded.

Deduplication uses an aggregate instead of a window to handle skew: with map-side partial aggregation, an id
that makes up a third of the table costs no more than any other. Payloads are excluded from that shuffle.

``scope`` lists grouping columns, such as ``batch_id``, whose groups are curated independently.
The sensor registry must also contain those columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.contract import DEFAULT_CONTRACT, SUPPORTED_UNITS, Contract
from thermogate.execution import (
    fits_broadcast,
    lookup,
    mark_possible_matches,
    split_possible_duplicates,
)
from thermogate.functions.columns import (
    all_matching_codes,
    with_columns,
    first_matching_code,
    alias_columns,
    union_by_name,
    texts,
)
from thermogate.functions.times import descending_time_key, parse_utc, seconds_between
from thermogate.functions.values import (
    parse_finite_number,
    is_blank,
    is_full_match,
    normalize_identifier,
    to_celsius,
    to_hundredths,
)
from thermogate.operators.picking import filter_by_key_bitmap
from thermogate.schemas import CURATED, DUPLICATES, PHYSICAL_KEY, PROVENANCE, QUARANTINE
from thermogate.sources.storage import PersistFn, recompute, persist_for_size_stats

# Winner columns required for validation, and the superset required for a release.
OBSERVED_VALUE_COLUMNS = (
    "sensor_id",
    "event_ts",
    "celsius",
    "required_complete",
    "finite_numeric",
    "unit_supported",
)
RELEASED_VALUE_COLUMNS = (*OBSERVED_VALUE_COLUMNS, "source_sha256")
# Eligibility rules for deduplication, in precedence order: reason code -> failure condition.
KEY_RULES = {
    "PARSE": "NOT parsed",
    "KEY": "NOT well_formed_id",
    "INGEST_PARSE": "ingest_ts IS NULL",
}
# Sort key for the versions of a record id; the minimum is the winner.
VERSION_ORDER = f"{descending_time_key('ingest_ts')} AS age, source_object, source_row"

_PRIMARY_REASON_EXPR = "substring_index(all_reasons, ';', 1)"
_PASSTHROUGH_COLUMNS = (
    "source_sha256",
    "event_time",
    "ingest_time",
    "reading",
    "operator_email",
    "raw_payload",
)
# One salt per bit of a bigint, so the salts used by an id can be aggregated into a bitmask.
_NUM_SALT_BUCKETS = 64
_SALT_EXPR = f"int(pmod(xxhash64(source_object, source_row), {_NUM_SALT_BUCKETS}))"


class CurationOutputs(NamedTuple):
    """The three disjoint outputs of curation."""

    curated: DataFrame
    quarantine: DataFrame
    duplicates: DataFrame


def validity_rules(contract: Contract) -> dict[str, str]:
    """Return the winner validation rules in precedence order, mapping each reason code to its failure condition."""
    return {
        "REQUIRED": "NOT required_complete",
        "NUMERIC": "NOT finite_numeric",
        "UNIT": "NOT unit_supported",
        "RANGE": f"NOT {contract.in_range('celsius')}",
        "TIME_PARSE": "event_ts IS NULL",
        "TIME_ORDER": f"event_ts IS NOT NULL AND NOT {contract.in_order('event_ts', 'ingest_ts')}",
        "REFERENCE": "NOT sensor_known",
    }


def cast_envelopes(envelopes: DataFrame) -> DataFrame:
    """Normalize the ids and unit and add typed columns, null where parsing fails. No rows are dropped."""
    typed = with_columns(
        envelopes,
        record_id=normalize_identifier("record_id"),
        sensor_id=normalize_identifier("sensor_id"),
        unit=normalize_identifier("unit"),
        parsed="lower(parse_ok) <=> 'true'",
        value_num=parse_finite_number("reading"),
        event_ts=parse_utc("event_time"),
        ingest_ts=parse_utc("ingest_time"),
    )
    return with_columns(
        typed,
        celsius=to_celsius("value_num", "unit"),
        finite_numeric="value_num IS NOT NULL",
        unit_supported=f"coalesce(unit IN ({texts(SUPPORTED_UNITS)}), false)",
        required_complete=(
            "record_id IS NOT NULL AND sensor_id IS NOT NULL AND unit IS NOT NULL "
            f"AND (value_num IS NOT NULL OR NOT {is_blank('reading')}) "
            f"AND (event_ts IS NOT NULL OR NOT {is_blank('event_time')}) "
            f"AND (ingest_ts IS NOT NULL OR NOT {is_blank('ingest_time')})"
        ),
    )


def validate_keys(
    envelopes: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Cast the envelopes, flag those ``eligible`` for deduplication and set ``key_reasons`` on the rest."""
    typed = with_columns(
        cast_envelopes(envelopes),
        well_formed_id=is_full_match("record_id", contract.record_id_pattern),
    )
    return with_columns(
        typed,
        eligible=f"NOT ({' OR '.join(KEY_RULES.values())})",
        key_reasons=f"IF(eligible, NULL, {all_matching_codes(KEY_RULES)})",
    )


def with_reasons(rows: DataFrame, reasons: str) -> DataFrame:
    """Set ``all_reasons`` to the given semicolon-delimited codes and ``primary_reason`` to the first code."""
    return with_columns(
        with_columns(rows, all_reasons=reasons), primary_reason=_PRIMARY_REASON_EXPR
    )


def normalize_registry(sensors: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the registry by normalized sensor id, keeping the minimum site, to prevent join fan-out."""
    normalized = with_columns(
        sensors, sensor_id=normalize_identifier("sensor_id")
    ).filter("sensor_id IS NOT NULL")
    return normalized.groupBy(*scope, "sensor_id").agg(
        *alias_columns(
            site="min(site)", entries="count(*)", distinct_sites="count(DISTINCT site)"
        )
    )


def with_sites(
    rows: DataFrame, sensors: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``site`` and ``sensor_known`` from the registry. Requires a normalized sensor id and a physical key."""
    registry = normalize_registry(sensors, scope).selectExpr(
        *scope, "sensor_id", "site", "true AS sensor_known"
    )
    enriched = lookup(
        rows, registry, [*scope, "sensor_id"], "left", spread_by=PHYSICAL_KEY, salts=32
    )
    return with_columns(enriched, sensor_known="sensor_known IS NOT NULL")


def group_versions(
    screened: DataFrame,
    carry: Sequence[str] = OBSERVED_VALUE_COLUMNS,
    scope: Sequence[str] = (),
    **tallies: str,
) -> DataFrame:
    """Return one row per record id, with its winner's physical key, ingest time and ``carry`` columns.

    The winner has the latest ingest time, with ties broken by lowest source object, then lowest source row.
    ``versions`` counts the eligible envelopes and is 0 if there is no winner. ``salts`` is the bitmask used
    by ``attach_winners``. ``tallies`` are additional aggregates over all envelopes of the id, computed here
    to avoid a second scan.
    """
    version_fields = ", ".join([VERSION_ORDER, "ingest_ts", *carry])
    versions = with_columns(
        screened, version=f"IF(eligible, struct({version_fields}), NULL)"
    )
    groups = versions.groupBy(*scope, "record_id").agg(
        *alias_columns(
            winner="min(version)",
            versions="count(version)",
            salts=f"bit_or(shiftleft(1L, {_SALT_EXPR}))",
            **tallies,
        )
    )
    return groups.selectExpr("* EXCEPT (winner)", "winner.* EXCEPT (age)")


def select_winners(
    screened: DataFrame,
    carry: Sequence[str] = OBSERVED_VALUE_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the latest eligible version of each record id, as selected by ``group_versions``."""
    return group_versions(screened, carry, scope).filter("versions > 0")


def validate(
    versions: DataFrame,
    sensors: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add site, quality flags, failure reasons, ``valid`` and, for valid rows, ``temperature_c``."""
    flagged = with_columns(
        with_sites(versions, sensors, scope),
        value_valid=f"coalesce({contract.in_range('celsius')}, false)",
        chronology_valid=f"coalesce({contract.in_order('event_ts', 'ingest_ts')}, false)",
        lag_seconds=seconds_between("event_ts", "ingest_ts"),
        all_reasons=f"nullif({all_matching_codes(validity_rules(contract))}, '')",
    )
    late_condition = contract.late("event_ts", "ingest_ts")
    return with_columns(
        flagged,
        timely=f"chronology_valid AND NOT {late_condition}",
        is_late=f"chronology_valid AND {late_condition}",
        primary_reason=_PRIMARY_REASON_EXPR,
        valid="all_reasons IS NULL",
        temperature_c=f"IF(all_reasons IS NULL, {to_hundredths('celsius')}, NULL)",
    )


def get_validated_winners(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the winner of each record id with its validation results."""
    return validate(
        select_winners(validate_keys(envelopes, contract)), sensors, contract
    )


def get_valid_observations(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return only the valid winners, for analyses that need neither ledgers nor source digests."""
    return get_validated_winners(envelopes, sensors, contract).filter("valid")


def attach_winners(
    screened: DataFrame,
    winners: DataFrame,
    also: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each envelope to its winner's provenance and ``also`` columns, and add a ``superseded`` flag.

    ``winners`` only needs to contain the relevant ids, usually a few percent. The join is salted by
    physical key, and each winner is replicated only for the salts that its own versions use.
    """
    provenance = [
        f"{name} AS winner_{name}" for name in PROVENANCE if name in winners.columns
    ]
    salted = winners.selectExpr(
        *scope,
        "record_id",
        *provenance,
        *also,
        "salts",
        f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt",
    ).filter("getbit(salts, salt) = 1")
    salted = F.broadcast(salted) if fits_broadcast(winners) else salted
    joined = with_columns(screened, salt=_SALT_EXPR).join(
        salted.drop("salts"), [*scope, "record_id", "salt"], "left"
    )
    differs_from_winner = (
        "source_row != winner_source_row OR source_object != winner_source_object"
    )
    return with_columns(
        joined.drop("salt"),
        superseded=f"coalesce(eligible AND ({differs_from_winner}), false)",
    )


def with_disposition(envelopes: DataFrame) -> DataFrame:
    """Set ``disposition`` to the target output, based on ``key_reasons``, ``superseded`` and ``all_reasons``."""
    annotated = with_reasons(
        envelopes, "IF(superseded, NULL, coalesce(key_reasons, all_reasons))"
    )
    return with_columns(
        annotated,
        disposition=first_matching_code(
            {"duplicates": "superseded", "quarantine": "all_reasons IS NOT NULL"},
            "curated",
        ),
    )


def as_curated(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Project valid winners onto the release column allowlist."""
    return with_columns(
        valid, event_time_utc="event_ts", ingest_time_utc="ingest_ts"
    ).selectExpr(*scope, *CURATED)


def _ledger_columns(columns: Sequence[str]) -> list[str]:
    return [
        f"nullif({name}, '') AS {name}" if name in _PASSTHROUGH_COLUMNS else name
        for name in columns
    ]


def as_quarantine(rejected: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Project rejected envelopes onto the quarantine schema."""
    return rejected.selectExpr(*scope, *_ledger_columns(QUARANTINE))


def as_duplicates(superseded: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Project superseded envelopes onto the duplicate ledger schema."""
    return with_columns(superseded, reason="'SUPERSEDED'").selectExpr(
        *scope, *_ledger_columns(DUPLICATES)
    )


def _with_payloads(
    joined: DataFrame,
    screened: DataFrame,
    lookup_df: DataFrame,
    keep: PersistFn,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``joined``, a small subset of ``screened`` selected by a join with ``lookup_df``.

    Unless that join is a broadcast, it runs on a narrow projection and payloads are fetched only for its result.
    """
    if fits_broadcast(lookup_df):
        return joined
    join_keys = [*scope, *PHYSICAL_KEY]
    annotations = keep(
        joined.select(
            *join_keys,
            *(name for name in joined.columns if name not in screened.columns),
        )
    )
    return filter_by_key_bitmap(screened, annotations, keep).join(
        annotations, join_keys
    )


def get_superseded_versions(
    envelopes: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return superseded versions with their winner's physical key and ingest time, for reports without payloads."""
    screened = validate_keys(envelopes, contract)
    duplicate_ids = group_versions(screened, carry=()).filter("versions > 1")
    return attach_winners(
        screened, duplicate_ids, ["ingest_ts AS winner_ingest_ts"]
    ).filter("superseded")


def get_superseded_envelopes(
    envelopes: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    keep: PersistFn = recompute,
) -> DataFrame:
    """Return superseded envelopes with their payloads and their winner's provenance. No registry is required."""
    screened = validate_keys(envelopes, contract)
    duplicate_ids = persist_for_size_stats(
        group_versions(screened, ["source_sha256"]).filter("versions > 1"), keep
    )
    return _with_payloads(
        attach_winners(screened, duplicate_ids).filter("superseded"),
        screened,
        duplicate_ids,
        keep,
    )


def get_rejected_envelopes(
    envelopes: DataFrame,
    sensors: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    keep: PersistFn = recompute,
) -> DataFrame:
    """Return ineligible envelopes and invalid winners with their rejection reasons."""
    screened = validate_keys(envelopes, contract)
    invalid = validate(select_winners(screened), sensors, contract).filter("NOT valid")
    reasons = persist_for_size_stats(invalid.select(*PHYSICAL_KEY, "all_reasons"), keep)
    annotated = with_reasons(
        screened.join(reasons, list(PHYSICAL_KEY), "left"),
        "coalesce(key_reasons, all_reasons)",
    )
    return _with_payloads(
        annotated.filter("all_reasons IS NOT NULL"), screened, reasons, keep
    )


def split_envelopes(
    screened: DataFrame,
    winners: DataFrame,
    scope: Sequence[str] = (),
    keep: PersistFn = recompute,
) -> CurationOutputs:
    """Build the three curation outputs from validated winners that include their source digests.

    Curated rows come directly from the winners. The ledgers need payloads, so the envelopes are rescanned
    and joined only to winners that have duplicates or are invalid. Envelopes of other ids are not shuffled.
    """
    flagged = winners.filter("versions > 1 OR versions = 1 AND all_reasons IS NOT NULL")
    flagged = persist_for_size_stats(
        flagged.selectExpr(*scope, "record_id", *PROVENANCE, "all_reasons", "salts"),
        keep,
    )
    candidates = screened
    if not fits_broadcast(flagged):
        marked = mark_possible_matches(screened, flagged, [*scope, "record_id"])
        candidates = marked.filter("_possible OR NOT eligible").drop("_possible")
    classified = with_disposition(
        attach_winners(candidates, flagged, ["all_reasons"], scope)
    )
    classified = _with_payloads(
        classified.filter("disposition != 'curated'"), screened, flagged, keep, scope
    )
    output_columns = [name for name in QUARANTINE | DUPLICATES if name != "reason"]
    ledger_rows = keep(classified.selectExpr(*scope, *output_columns, "disposition"))
    return CurationOutputs(
        curated=as_curated(winners.filter("all_reasons IS NULL"), scope),
        quarantine=as_quarantine(
            ledger_rows.filter("disposition = 'quarantine'"), scope
        ),
        duplicates=as_duplicates(
            ledger_rows.filter("disposition = 'duplicates'"), scope
        ),
    )


def _select_release_winners(
    envelopes: DataFrame, contract: Contract, scope: Sequence[str]
) -> DataFrame:
    """Select winners with the release columns. For large inputs, ids known to be unique skip the shuffle."""
    if fits_broadcast(envelopes):
        return select_winners(
            validate_keys(envelopes, contract), RELEASED_VALUE_COLUMNS, scope
        )
    splits = split_possible_duplicates(
        with_columns(envelopes, _id=normalize_identifier("record_id")), [*scope, "_id"]
    )
    possible_duplicates, unique = (
        validate_keys(df.drop("_id"), contract) for df in splits
    )
    winners = select_winners(possible_duplicates, RELEASED_VALUE_COLUMNS, scope)
    unique_winners = with_columns(
        unique.filter("eligible"), versions="1L", salts=f"shiftleft(1L, {_SALT_EXPR})"
    )
    return union_by_name([winners, unique_winners.select(winners.columns)])


def curate(
    envelopes: DataFrame,
    sensors: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    scope: Sequence[str] = (),
    keep: PersistFn = recompute,
) -> CurationOutputs:
    """Split the envelopes into curated, quarantined and duplicate rows.

    ``keep`` is the persist function for intermediate results shared between outputs. Pass the one from
    ``storage.scratch`` when using more than one output, so that shared results are computed only once.
    """
    screened = validate_keys(envelopes, contract)
    validated = validate(
        _select_release_winners(envelopes, contract, scope), sensors, contract, scope
    )
    value_columns = (
        "record_id",
        "sensor_id",
        "site",
        "event_ts",
        "ingest_ts",
        "temperature_c",
        "is_late",
    )
    winners = keep(
        validated.selectExpr(
            *scope, *value_columns, *PROVENANCE, "all_reasons", "versions", "salts"
        )
    )
    return split_envelopes(screened, winners, scope, keep)
