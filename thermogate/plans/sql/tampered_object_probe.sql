-- uses: verify_objects
WITH sound AS (
    SELECT object_uri, content_bytes, hex(content_bytes) AS digits
    FROM store_objects JOIN verify_objects USING (batch_id, object_key)
    WHERE area = 'raw' AND status = 'OK' AND octet_length(content_bytes) > 0
)
SELECT object_uri, sha256(content_bytes) AS original_sha256,
    sha256(unhex(printf('%02x', xor(('0x' || digits[1:2])::INTEGER, 1)) || digits[3:])) AS tampered_sha256,
    'INPUT_INTEGRITY' AS tampered_status, true AS detected
FROM sound
