"""Data contract versions: validation, parsing into typed parameters, and change impact analysis."""

from collections.abc import Mapping
from dataclasses import fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thermogate.contract import SUPPORTED_UNITS, Contract, Thresholds
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    named_struct,
    text,
    texts,
    explode_structs,
)
from thermogate.functions.json_text import (
    variant_integer,
    variant_number,
    variant_text,
    with_json_object,
)
from thermogate.functions.times import parse_utc
from thermogate.functions.values import is_full_match
from thermogate.operators.curation import (
    group_versions,
    cast_envelopes,
    validity_rules,
    with_sites,
)

THRESHOLD_FIELDS = tuple(field.name for field in fields(Thresholds))
LIMIT_FIELDS = (
    "as_of",
    "min_c",
    "max_c",
    "late_threshold_seconds",
    "record_id_pattern",
)

# Leaf fields use the variant type to distinguish the number 900 from the string "900".
_DOCUMENT_SCHEMA = (
    "schema_version string, as_of variant, supported_units array<string>, "
    "temperature_range_c struct<min: variant, max: variant>, "
    "late_threshold_seconds variant, record_id_pattern variant, "
    f"release_thresholds struct<{', '.join(f'{name}: variant' for name in THRESHOLD_FIELDS)}>"
)


def parse_contracts(documents: DataFrame) -> DataFrame:
    """Parse each document into a validation ``status`` and, if that is OK, typed limit and threshold columns."""
    json_documents = with_json_object(
        documents, "contract_json", ["schema_version"], "object"
    )
    parsed = with_columns(
        json_documents,
        document=f"from_json(contract_json, {text(_DOCUMENT_SCHEMA)})",
        as_of=parse_utc(variant_text("document.as_of")),
        min_c=variant_number("document.temperature_range_c.min"),
        max_c=variant_number("document.temperature_range_c.max"),
        late_threshold_seconds=variant_integer("document.late_threshold_seconds"),
        record_id_pattern=variant_text("document.record_id_pattern"),
        **{
            name: variant_number(f"document.release_thresholds.{name}")
            for name in THRESHOLD_FIELDS
        },
    )
    validity_conditions = [
        "as_of IS NOT NULL AND min_c IS NOT NULL AND max_c IS NOT NULL AND late_threshold_seconds >= 0",
        # Validate the pattern with the Java regex engine, since that is what will evaluate it.
        "record_id_pattern IS NOT NULL",
        "try_reflect('java.util.regex.Pattern', 'compile', record_id_pattern) IS NOT NULL",
        *(f"{name} >= 0 AND {name} <= 1" for name in THRESHOLD_FIELDS),
    ]
    failure_conditions = {
        "CHECKSUM": "sha256 != sha2(contract_json, 256)",
        "MALFORMED": "object IS NULL",
        "UNITS": f"NOT sort_array(array_distinct(document.supported_units)) <=> array({texts(SUPPORTED_UNITS)})",
        "INVALID": f"({' AND '.join(validity_conditions)}) IS NOT TRUE",
    }
    return with_columns(
        parsed, status=first_matching_code(failure_conditions, "OK")
    ).selectExpr(
        "contract_id",
        "status",
        *(
            f"IF(status = 'OK', {name}, NULL) AS {name}"
            for name in LIMIT_FIELDS + THRESHOLD_FIELDS
        ),
        "object.schema_version",
    )


def _as_contract(row: Row) -> Contract:
    return Contract(
        **{name: row[name] for name in LIMIT_FIELDS},
        thresholds=Thresholds(**{name: row[name] for name in THRESHOLD_FIELDS}),
        schema_version=row.schema_version or "unversioned",
    )


def collect_valid_contracts(documents: DataFrame) -> dict[int, Contract]:
    """Collect valid contracts to the driver by id. They are configuration, so their number does not grow with the data."""
    return {
        row.contract_id: _as_contract(row)
        for row in parse_contracts(documents).collect()
        if row.status == "OK"
    }


def load_contract(
    spark: SparkSession, path: str, sha256: str | None = None
) -> Contract:
    """Read one contract file. Raise ``ValueError`` if it is invalid or does not match ``sha256``, when given."""
    document = spark.read.text(path, wholetext=True).select(
        *alias_columns(
            contract_id="0L", contract_json="value", sha256=F.lit(sha256).cast("string")
        )
    )
    row = parse_contracts(document).first()
    if row is None or row.status != "OK":
        raise ValueError(
            f"contract {path} is refused: {row.status if row else 'MALFORMED'}"
        )
    return _as_contract(row)


def _outcome_expr(contract: Contract, id_match_column: str) -> str:
    latest_version_outcome = first_matching_code(
        {**validity_rules(contract), "LATE": contract.late("event_ts", "ingest_ts")},
        "ON_TIME",
    )
    return f"CASE WHEN fate = 'PARSE' THEN fate WHEN NOT {id_match_column} THEN 'KEY' ELSE coalesce(fate, {latest_version_outcome}) END"


def analyze_change_impact(
    envelopes: DataFrame,
    sensors: DataFrame,
    current: Contract,
    proposals: Mapping[int, Contract],
) -> DataFrame:
    """Count the envelopes by their outcome under the ``current`` contract and under each of the ``proposals``.

    A contract's id pattern accepts or rejects all versions of a record, and no contract affects which version
    is retained. Deduplication therefore runs once, regardless of id format, and all contracts reuse the result.
    """
    if not proposals:
        return analyze_change_impact(envelopes, sensors, current, {0: current}).filter(
            "false"
        )
    typed = with_columns(
        cast_envelopes(envelopes), eligible="parsed AND ingest_ts IS NOT NULL"
    )
    deduplicated = group_versions(
        typed,
        unparsed="count_if(NOT parsed)",
        undated="count_if(parsed AND ingest_ts IS NULL)",
    )
    patterns = sorted(
        {contract.record_id_pattern for contract in [current, *proposals.values()]}
    )
    id_match_columns = {
        pattern: f"accepted_{index}" for index, pattern in enumerate(patterns)
    }
    with_match_flags = with_columns(
        with_sites(deduplicated, sensors),
        **{
            flag: is_full_match("record_id", pattern)
            for pattern, flag in id_match_columns.items()
        },
    )
    status_counts_expr = explode_structs(
        [
            named_struct(fate="'PARSE'", envelopes="unparsed"),
            named_struct(fate="'INGEST_PARSE'", envelopes="undated"),
            named_struct(fate="'SUPERSEDED'", envelopes="versions - 1"),
            named_struct(fate="string(NULL)", envelopes="least(versions, 1)"),
        ]
    )
    outcome_exprs = {
        f"outcome_{index}": _outcome_expr(
            contract, id_match_columns[contract.record_id_pattern]
        )
        for index, contract in enumerate([current, *proposals.values()])
    }
    outcome_counts = (
        with_match_flags.selectExpr("*", status_counts_expr)
        .filter("envelopes > 0")
        .groupBy(*alias_columns(**outcome_exprs))
        .agg(*alias_columns(envelopes="sum(envelopes)"))
    )
    transitions_expr = explode_structs(
        named_struct(
            contract_id=f"{contract_id}L",
            old_outcome="outcome_0",
            new_outcome=f"outcome_{index}",
        )
        for index, contract_id in enumerate(proposals, start=1)
    )
    return (
        outcome_counts.selectExpr(transitions_expr, "envelopes")
        .groupBy("contract_id", "old_outcome", "new_outcome")
        .agg(*alias_columns(records="sum(envelopes)"))
    )
