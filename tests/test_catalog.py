import pytest

from tests.support import (
    to_multiset,
    expected,
    expected_multiset,
    read_json_lines,
    stored,
    tuples,
)
from thermogate import DEFAULT_CONTRACT
from thermogate.operators.catalog import CatalogStore
from thermogate.operators.descriptions import DATASETS, Ownership, catalog_entries
from thermogate.plans import governance
from thermogate.schemas import (
    CATALOG_ENTRY,
    CURATED,
    DUPLICATES,
    QUARANTINE,
    SOURCE_FIELDS,
)
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.tables import read_table, read_tables


def test_catalog_metadata_matches_datasets(spark, tiny_dir, out_dir):
    envelopes = stored(tiny_dir, "envelopes")
    csv_row_count = sum(row["source_object"].endswith(".csv") for row in envelopes)
    datasets = [
        ("source_a", csv_row_count, SOURCE_FIELDS, True, 30),
        ("source_b", len(envelopes) - csv_row_count, SOURCE_FIELDS, True, 30),
        (
            "qa_sample",
            len(expected(tiny_dir, "staged_measurements")),
            ["record_id", "reference_c"],
            False,
            30,
        ),
        (
            "registry",
            len(stored(tiny_dir, "sensors")),
            ["sensor_id", "site"],
            False,
            30,
        ),
        (
            "curated_candidate",
            len(expected(tiny_dir, "curate_observations")),
            CURATED,
            False,
            90,
        ),
        (
            "quarantine",
            len(expected(tiny_dir, "quarantine_ledger")),
            QUARANTINE,
            True,
            7,
        ),
        (
            "duplicates",
            len(expected(tiny_dir, "duplicate_ledger")),
            DUPLICATES,
            True,
            7,
        ),
    ]
    catalog_df = governance.build_catalog(spark, tiny_dir, out_dir).drop("location_uri")
    assert to_multiset(catalog_df) == to_multiset(
        (name, count, ",".join(sorted(columns)), *rest)
        for name, count, columns, *rest in datasets
    )
    for entry in read_json_lines(
        f"{get_latest_output_folder(spark, out_dir)}/catalog.json"
    ):
        assert list(entry) == list(CATALOG_ENTRY) and None not in entry.values()


def test_invalid_catalog_entry_is_rejected(spark, tiny_dir):
    metadata_df = spark.sql(
        "SELECT 'registry' AS dataset_id, 'x' AS location_uri, 1L AS row_count, 'x' AS sha256, 1L AS bytes, "
        "repeat('0', 64) AS input_manifest_sha256, 'x' AS quality_report"
    )
    schemas = dict.fromkeys(DATASETS, read_table(spark, tiny_dir, "sensors").schema)
    assert (
        len(
            catalog_entries(
                metadata_df, schemas, DEFAULT_CONTRACT, Ownership()
            ).collect()
        )
        == 1
    )
    with pytest.raises(Exception, match="invalid catalog entry registry: steward"):
        catalog_entries(
            metadata_df, schemas, DEFAULT_CONTRACT, Ownership(steward="")
        ).collect()


def test_catalog_merge_is_order_independent_and_idempotent(spark, rough_dir, out_dir):
    entries_df, candidates_df = read_tables(
        spark, rough_dir, "catalog_entries", "candidate_manifests"
    )
    for predicate in ("candidate_id % 2 = 1", "candidate_id % 2 = 0", "true"):
        CatalogStore(spark, out_dir).merge(entries_df.filter(predicate), candidates_df)
    store = CatalogStore(spark, out_dir)
    columns = list(expected(rough_dir, "merge_catalog_versions")[0])
    assert to_multiset(store.current().select(*columns)) == expected_multiset(
        rough_dir, "merge_catalog_versions"
    )
    failed_fields_by_entry = {
        repr(row): row["failed_fields"]
        for row in expected(rough_dir, "validated_entries")
        if row["failed_fields"]
    }
    assert sorted(tuples(store.invalid().select("failed_fields"))) == sorted(
        zip(failed_fields_by_entry.values())
    )
