-- The manifest entries that the store does not hold with the listed size and digest.
-- uses: listed_objects
SELECT l.* FROM listed_objects l
ANTI JOIN artifact_inventory i ON i.artifact_uri = l.uri AND i.size_bytes = l.bytes AND i.sha256 = l.sha256
