-- One row per entry of a trusted manifest.
SELECT batch_id, entry.key AS object_key, folder_uri || '/' || entry.key AS uri,
    entry.bytes, entry.records, entry.sha256
FROM (SELECT batch_id, folder_uri, unnest(objects) AS entry FROM trusted_manifests)
