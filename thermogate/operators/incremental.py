"""Incrementally update curation results as envelopes arrive, sensors are registered and sources are withdrawn.

Each operation writes only its changes, in a single commit across five tables:

- ``ledger``: envelopes with their disposition. This restricted table stores the raw payloads, which
  are needed when a winner is superseded.
- ``curated``: the curated ledger rows, projected to the release schema.
- ``retired``: tombstones for obsolete rows in both tables, keyed by physical key and revision.
- ``winners``: the winning version of each ID with multiple versions. Duplicates reference it by ID, so
  changing the winner writes one row regardless of how many versions exist.
- ``withdrawals``: the withdrawn source objects, with the reason and row count.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import (
    concurrently,
    fits_broadcast,
    lookup,
    split_by_bloom_filter,
    split_possible_duplicates,
    sparse_lookup,
)
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    union_by_name,
)
from thermogate.functions.values import normalize_identifier
from thermogate.operators import curation
from thermogate.schemas import (
    CURATED,
    PHYSICAL_KEY,
    PROVENANCE,
    QUARANTINE,
    SOURCE_FIELDS,
    WINNER_PROVENANCE,
)
from thermogate.sources.buckets import (
    BUCKET_SCHEMA,
    repartition_for_bucketed_write,
    build_bucket_filter,
    with_bucket,
    write_table_folder,
)
from thermogate.sources.commits import CommitLog
from thermogate.sources.storage import PersistFn, scratch, persist_for_size_stats
from thermogate.sources.tables import create_local_table

_KEY = list(PHYSICAL_KEY)
_REVISION_FIELD = {"revision": "bigint"}
_RECORD_STATE_SCHEMA = {
    "record_id": "string",
    "temperature_c": "decimal(8,2)",
    "disposition": "string",
    **_REVISION_FIELD,
    **BUCKET_SCHEMA,
}
_TABLE_SCHEMAS = {
    "ledger": {
        **QUARANTINE,
        "site": "string",
        **dict.fromkeys(("event_ts", "ingest_ts"), "timestamp_ntz"),
        **dict.fromkeys(("is_late", "eligible"), "boolean"),
        **_RECORD_STATE_SCHEMA,
    },
    "curated": {**CURATED, **_REVISION_FIELD},
    "retired": {**PHYSICAL_KEY, **_RECORD_STATE_SCHEMA},
    "winners": {"record_id": "string", **WINNER_PROVENANCE, **_REVISION_FIELD},
    "withdrawals": {"source_object": "string", "status": "string", "records": "bigint"},
}
_IS_WINNER = "eligible AND disposition != 'duplicates'"
_DISPOSITION_LABEL_MAP = (
    "map('curated', 'CURATED', 'quarantine', 'QUARANTINED', 'duplicates', 'SUPERSEDED')"
)


class LedgerChanges(NamedTuple):
    """The ledger rows retired and added by one commit, read from that commit's files."""

    retired: DataFrame
    added: DataFrame

    def to_curated(self) -> DataFrame:
        """Return the inserts, updates and deletes applied to the curated table."""
        return diff_curated(*(rows.filter("disposition = 'curated'") for rows in self))

    def moves(self) -> DataFrame:
        """Return each stored envelope that changed, with its old and new disposition (``old_place``, ``new_place``)."""
        before = self.retired.selectExpr(
            *_KEY, "record_id", f"{_DISPOSITION_LABEL_MAP}[disposition] AS old_place"
        )
        return before.join(self.added.drop("record_id"), _KEY, "left").selectExpr(
            *before.columns,
            f"coalesce({_DISPOSITION_LABEL_MAP}[disposition], 'WITHDRAWN') new_place",
            "temperature_c",
            "all_reasons",
        )


class CurationStore:
    """Maintains the three curation outputs for all merged envelopes, regardless of arrival order or batching.

    A winner is validated against the registry and contract of the operation that selects or requalifies it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return not self._log.folders

    def curated(self) -> DataFrame:
        """Return a snapshot of the curated rows. Like the other outputs, it is unaffected by later commits."""
        return self._current("curated").select(*CURATED)

    def outputs(self) -> curation.CurationOutputs:
        """Return the current curated, quarantined and duplicate rows."""
        ledger = self._current("ledger")
        quarantined, duplicates = (
            ledger.filter(f"disposition = '{name}'")
            for name in ("quarantine", "duplicates")
        )
        superseded = lookup(
            duplicates,
            self._winners().drop("revision"),
            ["record_id"],
            "inner",
            spread_by=_KEY,
        )
        return curation.CurationOutputs(
            self.curated(),
            curation.as_quarantine(quarantined),
            curation.as_duplicates(superseded),
        )

    def withdrawals(self) -> DataFrame:
        """Return every withdrawn source object with its ``status`` and ``records`` count."""
        return self._read("withdrawals")

    def merge(
        self,
        envelopes: DataFrame,
        sensors: DataFrame,
        contract: Contract = DEFAULT_CONTRACT,
        epoch: int | None = None,
    ) -> LedgerChanges:
        """Merge the envelopes that are not yet stored, skipping a streaming ``epoch`` that is already committed.

        New envelopes are deduplicated against only the stored winners of their IDs, reading only those IDs' buckets.
        """
        if epoch is not None and epoch <= self._log.epoch:
            return LedgerChanges(self._nothing("retired"), self._nothing("ledger"))
        with scratch(self._log.spark) as keep:
            stored = superseded = self._nothing("ledger")
            if not self.is_new:
                stored = self._current("ledger", build_bucket_filter(envelopes))
                envelopes = _join_by_key(
                    envelopes, _find_existing_keys(envelopes, stored, keep), "left_anti"
                )
            incoming = curation.validate_keys(envelopes, contract)
            conflict_winners = keep(
                _resolve_version_conflicts(incoming, stored.filter(_IS_WINNER))
            )
            if not self.is_new:
                changed_winners = conflict_winners.filter(
                    "former != struct(source_object, source_row)"
                )
                superseded = _fetch_stored_rows(
                    stored, changed_winners.select("former.*"), keep
                )
            validated = curation.validate(
                _mark_superseded(envelopes, conflict_winners, contract),
                sensors,
                contract,
            )
            duplicates = with_columns(
                curation.with_reasons(superseded, "string(NULL)"),
                disposition="'duplicates'",
            )
            return self._commit(
                superseded,
                union_by_name([curation.with_disposition(validated), duplicates]),
                conflict_winners,
                epoch=epoch,
            )

    def requalify(
        self, registrations: DataFrame, contract: Contract = DEFAULT_CONTRACT
    ) -> LedgerChanges:
        """Revalidate quarantined winners whose previously unknown sensor appears in ``registrations``."""
        unknown_sensor_rows = self._current("ledger").filter(
            "disposition = 'quarantine' AND endswith(all_reasons, 'REFERENCE')"
        )
        registered_ids = curation.normalize_registry(registrations).select("sensor_id")
        with scratch(self._log.spark) as keep:
            affected = keep(
                lookup(
                    unknown_sensor_rows,
                    registered_ids,
                    ["sensor_id"],
                    "left_semi",
                    spread_by=_KEY,
                    salts=32,
                )
            )
            return self._commit(
                affected, _revalidate_as_winners(affected, registrations, contract)
            )

    def withdraw(
        self,
        objects: DataFrame,
        sensors: DataFrame,
        contract: Contract = DEFAULT_CONTRACT,
    ) -> LedgerChanges:
        """Remove all envelopes of ``objects`` (source_object, status) and reselect winners from the remaining versions."""
        with scratch(self._log.spark) as keep:
            objects = keep(
                objects.groupBy("source_object").agg(
                    *alias_columns(status="min(status)")
                )
            )
            join_objects = partial(
                lookup,
                table=objects,
                on=["source_object"],
                spread_by=["source_row"],
                salts=32,
            )
            withdrawn = join_objects(self._current("ledger"), how="inner")
            withdrawn = keep(
                withdrawn.select(*_TABLE_SCHEMAS["retired"], "eligible", "status")
            )
            withdrawn_winner_ids = withdrawn.filter(_IS_WINNER).select("record_id")
            duplicates = self._current(
                "ledger", build_bucket_filter(withdrawn_winner_ids)
            ).filter("disposition = 'duplicates'")
            remaining_versions = lookup(
                join_objects(duplicates, how="left_anti"),
                withdrawn_winner_ids,
                ["record_id"],
                "left_semi",
                spread_by=_KEY,
            )
            new_winners = _fetch_stored_rows(
                duplicates, curation.select_winners(remaining_versions, carry=()), keep
            )
            withdrawals = withdrawn.groupBy("source_object", "status").agg(
                *alias_columns(records="count(*)")
            )
            return self._commit(
                union_by_name([withdrawn, new_winners]),
                _revalidate_as_winners(new_winners, sensors, contract),
                new_winners,
                withdrawals,
            )

    def compact(self) -> None:
        """Rewrite the current state as a single commit, without retired rows. Earlier folders stay readable."""
        with self._log.replace() as folder:
            self._write(
                folder,
                self._current("ledger"),
                winners=self._winners(),
                withdrawals=self.withdrawals(),
            )

    def _read(self, table: str) -> DataFrame:
        return self._log.read(table, _TABLE_SCHEMAS[table])

    def _nothing(self, table: str) -> DataFrame:
        return create_local_table(self._log.spark, [], _TABLE_SCHEMAS[table])

    def _winners(self) -> DataFrame:
        return self._log.read_latest(
            "winners", _TABLE_SCHEMAS["winners"], ["record_id"]
        )

    def _current(self, table: str, predicate: Column | str = "true") -> DataFrame:
        join_keys = [*_KEY, "revision"]
        rows = self._read(table).filter(predicate)
        retired = self._read("retired").filter(predicate).select(*join_keys)
        return sparse_lookup(
            rows, retired, join_keys, "left_anti", spread_by=_KEY, salts=1
        )

    def _commit(
        self,
        retired: DataFrame,
        added: DataFrame,
        winners: DataFrame | None = None,
        withdrawals: DataFrame | None = None,
        epoch: int | None = None,
    ) -> LedgerChanges:
        log = self._log
        winner_columns = {f"winner_{name}": name for name in PROVENANCE}
        winners = (
            None
            if winners is None
            else log.as_revision(with_columns(winners, **winner_columns))
        )
        with log.append(epoch) as folder:
            ledger = with_bucket(log.as_revision(added))
            changes = self._write(
                folder,
                ledger,
                retired=retired,
                winners=winners,
                withdrawals=withdrawals,
            )
        log.fold(_TABLE_SCHEMAS)
        return changes

    def _write(
        self, folder: str, ledger: DataFrame, **given: DataFrame | None
    ) -> LedgerChanges:
        def write(table: str, rows: DataFrame | None) -> DataFrame:
            rows = self._nothing(table) if rows is None else rows
            return write_table_folder(
                rows.select(*_TABLE_SCHEMAS[table]), f"{folder}/{table}"
            )

        ledger = write(
            "ledger",
            repartition_for_bucketed_write(ledger.select(*_TABLE_SCHEMAS["ledger"])),
        )
        given["curated"] = curation.as_curated(
            ledger.filter("disposition = 'curated'"), ["revision"]
        )
        other_tables = [table for table in _TABLE_SCHEMAS if table != "ledger"]
        written_tables = concurrently(
            self._log.spark,
            *(partial(write, table, given.get(table)) for table in other_tables),
        )
        return LedgerChanges(written_tables[other_tables.index("retired")], ledger)


def _join_by_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return sparse_lookup(rows, keys, _KEY, how, spread_by=_KEY, salts=1)


def _fetch_stored_rows(
    stored: DataFrame, keys: DataFrame, keep: PersistFn
) -> DataFrame:
    """Fetch the stored rows, including payloads, for a small set of physical keys."""
    return keep(
        _join_by_key(
            stored, persist_for_size_stats(keys.select(*_KEY), keep), "left_semi"
        )
    )


def _find_existing_keys(
    envelopes: DataFrame, stored: DataFrame, keep: PersistFn
) -> DataFrame:
    """Return the incoming physical keys that are already stored.

    Only keys whose source object may appear on both sides are shuffled.
    """
    incoming_keys = envelopes.select(*_KEY)
    stored_keys = stored.select(*_KEY)
    if not fits_broadcast(incoming_keys):
        stored_keys = keep(
            split_by_bloom_filter(stored_keys, incoming_keys, ["source_object"])[0]
        )
        incoming_keys, _ = split_by_bloom_filter(
            incoming_keys, stored_keys, ["source_object"]
        )
    return persist_for_size_stats(
        stored_keys.join(incoming_keys, _KEY, "left_semi"), keep
    )


def _resolve_version_conflicts(
    incoming: DataFrame, stored_winners: DataFrame
) -> DataFrame:
    """Return the winner of each incoming ID with multiple versions, and the stored ``former`` winner, if any.

    Each task sorts all the versions it ranks, so single-version IDs are filtered out first.
    """
    ranking_columns = ("record_id", "eligible", "ingest_ts", *PROVENANCE)
    stored_versions = stored_winners
    incoming_ids = incoming.select("record_id")
    if fits_broadcast(incoming_ids):
        stored_versions = stored_versions.join(incoming_ids, "record_id", "left_semi")
    stored_versions = stored_versions.selectExpr(
        *ranking_columns, "struct(source_object, source_row) AS held"
    )
    versions = union_by_name([incoming.select(*ranking_columns), stored_versions])
    if not fits_broadcast(incoming):
        versions, _ = split_possible_duplicates(versions, ["record_id"])
    id_groups = curation.group_versions(
        versions, ["source_sha256"], former="min(held)", arrived="any(held IS NULL)"
    )
    return id_groups.filter("versions > 1 AND arrived").drop("arrived")


def _mark_superseded(
    envelopes: DataFrame, conflict_winners: DataFrame, contract: Contract
) -> DataFrame:
    """Validate envelope keys and add the ``superseded`` flag. IDs without conflicts bypass the shuffle join."""
    if fits_broadcast(conflict_winners):
        return curation.attach_winners(
            curation.validate_keys(envelopes, contract), conflict_winners
        )
    splits = split_by_bloom_filter(
        with_columns(envelopes, _id=normalize_identifier("record_id")),
        conflict_winners.selectExpr("record_id AS _id"),
        ["_id"],
    )
    possible_conflicts, non_conflicting = (
        curation.validate_keys(rows.drop("_id"), contract) for rows in splits
    )
    return union_by_name(
        [
            curation.attach_winners(possible_conflicts, conflict_winners),
            with_columns(non_conflicting, superseded="false"),
        ]
    )


def _revalidate_as_winners(
    stored: DataFrame, sensors: DataFrame, contract: Contract
) -> DataFrame:
    """Revalidate eligible ledger rows as the winners of their IDs."""
    envelopes = stored.selectExpr(
        *PROVENANCE,
        *SOURCE_FIELDS,
        "raw_payload",
        "'true' parse_ok",
        "false superseded",
    )
    return curation.with_disposition(
        curation.validate(
            curation.validate_keys(envelopes, contract), sensors, contract
        )
    )


def diff_curated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the IDs inserted, deleted or updated (sourced from a different envelope) between two curated snapshots."""
    diff_columns = (*PHYSICAL_KEY, "temperature_c")
    before, after = (
        snapshot.selectExpr(
            "record_id", *(f"{name} AS {prefix}_{name}" for name in diff_columns)
        )
        for prefix, snapshot in (("old", old), ("new", new))
    )
    action_conditions = {
        "INSERT": "old_source_row IS NULL",
        "DELETE": "new_source_row IS NULL",
        "UPDATE": "old_source_row != new_source_row OR old_source_object != new_source_object",
    }
    joined = before.join(after, "record_id", "full")
    return joined.selectExpr(
        "record_id",
        f"{first_matching_code(action_conditions)} AS action",
        "* EXCEPT (record_id)",
    ).filter("action IS NOT NULL")
