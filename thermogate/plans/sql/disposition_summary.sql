-- uses: curate_observations, quarantine_ledger, duplicate_ledger
SELECT *,
    curated_records / nullif(raw_records, 0) AS retained_fraction,
    quarantined_records / nullif(raw_records, 0) AS rejected_fraction,
    duplicate_versions / nullif(raw_records, 0) AS duplicate_fraction,
    (quarantined_records + duplicate_versions) / nullif(raw_records, 0) AS not_in_candidate_fraction,
    curated_records + quarantined_records + duplicate_versions AS physical_partition_count,
    physical_partition_count = raw_records AS partition_matches_raw
FROM (
    SELECT (SELECT count(*) FROM envelopes) AS raw_records,
        (SELECT count(*) FROM curate_observations) AS curated_records,
        (SELECT count(*) FROM quarantine_ledger) AS quarantined_records,
        (SELECT count(*) FROM duplicate_ledger) AS duplicate_versions
)
