-- Every catalog entry with the fields that fail.
SELECT *, concat_ws(';',
    CASE WHEN coalesce(allowed_use, '') = '' THEN 'allowed_use' END,
    CASE WHEN as_of IS NULL THEN 'as_of' END,
    CASE WHEN coalesce(classification, '') = '' THEN 'classification' END,
    CASE WHEN NOT regexp_full_match(coalesce(code_sha256, ''), '[0-9a-f]{64}') THEN 'code_sha256' END,
    CASE WHEN list_bool_and(list_transform(
        column_list, lambda c: (c.name || c.type || c.meaning || c.nullable) IS NOT NULL
    )) IS NOT TRUE THEN 'column_list' END,
    CASE WHEN NOT regexp_full_match(coalesce(contract_sha256, ''), '[0-9a-f]{64}') THEN 'contract_sha256' END,
    CASE WHEN coalesce(dataset_id, '') = '' THEN 'dataset_id' END,
    CASE WHEN NOT regexp_full_match(coalesce(input_manifest_sha256, ''), '[0-9a-f]{64}')
        THEN 'input_manifest_sha256' END,
    CASE WHEN coalesce(location_uri, '') = '' THEN 'location_uri' END,
    CASE WHEN coalesce(owner_name, '') = '' THEN 'owner_name' END,
    CASE WHEN provenance IS NULL THEN 'provenance' END,
    CASE WHEN coalesce(purpose, '') = '' THEN 'purpose' END,
    CASE WHEN coalesce(quality_report, '') = '' THEN 'quality_report' END,
    CASE WHEN retention IS NULL THEN 'retention' END,
    CASE WHEN coalesce(row_count, -1) < 0 THEN 'row_count' END,
    CASE WHEN coalesce(schema_version, '') = '' THEN 'schema_version' END,
    CASE WHEN coalesce(steward, '') = '' THEN 'steward' END,
    CASE WHEN coalesce(title, '') = '' THEN 'title' END
) AS failed_fields
FROM catalog_entries
