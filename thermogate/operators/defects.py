"""Defect reports by physical row. A row can have several defect codes, so counts must not be summed across codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from thermogate.execution import top_n_per_group
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    named_struct,
    union_by_name,
    text,
    explode_structs,
)
from thermogate.operators.curation import attach_winners
from thermogate.schemas import PHYSICAL_KEY

# Maps each curation reason to its defect code and the population it is counted in.
DEFECTS = {
    "PARSE": ("PARSE_FAILURE", "Parsed intake"),
    "KEY": ("INVALID_RECORD_ID", "Parsed intake"),
    "INGEST_PARSE": ("INGEST_TIME_PARSE", "Parsed intake"),
    "SUPERSEDED": ("DUPLICATE_VERSION", "Key-eligible records before deduplication"),
    "REQUIRED": ("REQUIRED_FIELD_MISSING", "Deterministic winners W"),
    "NUMERIC": ("NUMERIC_INVALID", "Deterministic winners W"),
    "UNIT": ("UNIT_UNSUPPORTED", "Deterministic winners W"),
    "RANGE": ("VALUE_OUT_OF_RANGE", "Deterministic winners W"),
    "TIME_PARSE": ("EVENT_TIME_PARSE", "Deterministic winners W"),
    "TIME_ORDER": ("TIME_ORDER", "Deterministic winners W"),
    "REFERENCE": ("UNKNOWN_SENSOR", "Deterministic winners W"),
    "LATE": ("LATE_RETAINED", "Chronologically valid winners W"),
}

_IDENTITY_COLUMNS = (*PHYSICAL_KEY, "record_id", "sensor_id")


def _explode_defects(df: DataFrame, reasons_expr: str) -> DataFrame:
    """Explode semicolon-delimited reasons into one row each, adding ``defect_code`` and ``population``."""
    map_entries = ", ".join(
        f"{text(reason)}, {named_struct(defect_code=text(code), population=text(population))}"
        for reason, (code, population) in DEFECTS.items()
    )
    exploded = df.selectExpr("*", f"explode(split({reasons_expr}, ';')) AS reason")
    return with_columns(exploded, defect=f"map({map_entries})[reason]").selectExpr(
        "*", "defect.*"
    )


def list_defects(screened: DataFrame, winners: DataFrame) -> DataFrame:
    """Return one row per envelope and defect code, given key-validated envelopes and their validated winners.

    An ineligible envelope is reported under its primary reason only.
    """
    flagged = with_columns(
        winners.filter("versions > 1 OR is_late OR NOT valid"),
        findings="IF(is_late, concat_ws(';', all_reasons, 'LATE'), all_reasons)",
    )
    reasons_expr = "IF(superseded, 'SUPERSEDED', coalesce(substring_index(key_reasons, ';', 1), findings))"
    defects = _explode_defects(
        attach_winners(screened, flagged, ["findings"]), reasons_expr
    )
    return defects.selectExpr(
        "defect_code", *PHYSICAL_KEY, "population", "record_id", "sensor_id"
    )


def count_defects(validated_groups: DataFrame) -> DataFrame:
    """Compute the nonzero ``list_defects`` row counts per code from ``intake_quality.validate_id_groups``."""
    count_exprs = {
        "PARSE": "sum(envelopes - parsed_envelopes)",
        "KEY": "sum(misnamed_envelopes)",
        "INGEST_PARSE": "sum(parsed_envelopes - misnamed_envelopes - versions)",
        "SUPERSEDED": "sum(greatest(versions - 1, 0))",
        "LATE": "count_if(is_late)",
    }
    totals_expr = explode_structs(
        named_struct(
            defect_code=text(code),
            population=text(population),
            defect_count=count_exprs.get(
                reason, f"count_if(array_contains(reasons, {text(reason)}))"
            ),
        )
        for reason, (code, population) in DEFECTS.items()
    )
    winners = with_columns(
        validated_groups, reasons="IF(versions > 0, split(all_reasons, ';'), NULL)"
    )
    return winners.selectExpr(totals_expr).filter("defect_count > 0")


def sample_defects(
    defects: DataFrame, counts: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Return the first ``sample_size`` rows per code by physical key, with the total from ``count_defects``."""
    samples = top_n_per_group(
        defects.drop("population"), "defect_code", list(PHYSICAL_KEY), sample_size
    )
    return samples.join(counts, "defect_code").selectExpr(
        "defect_code",
        "bigint(place) AS sample_number",
        "population",
        "defect_count",
        *_IDENTITY_COLUMNS,
    )


def get_top_defects(rejection_summary: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` codes in ``intake_quality.summarize_rejections``, each with its first row as an example."""
    counts = (
        _explode_defects(
            rejection_summary, "IF(eligible, reasons, substring_index(reasons, ';', 1))"
        )
        .groupBy("defect_code")
        .agg(*alias_columns(defect_count="sum(records)", example="min(example)"))
    )
    # The unpartitioned window is safe because there is only one row per code.
    return counts.selectExpr(
        "row_number() OVER (ORDER BY defect_count DESC, defect_code) AS position",
        "defect_code",
        "defect_count",
        "example.*",
    ).filter(f"position <= {top_n}")


def scan_for_email_addresses(
    datasets: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count values containing '@' in the given columns of each dataset, without exposing the values."""
    counts = union_by_name(
        df.selectExpr(
            explode_structs(
                named_struct(
                    dataset=text(name),
                    column_name=text(column),
                    scanned=f"count({column})",
                    leaks=f"count_if(contains({column}, '@'))",
                )
                for column in columns
            )
        )
        for name, (df, columns) in datasets.items()
    )
    return with_columns(counts, status="IF(leaks = 0, 'PASS', 'FAIL')")
