"""Reference queries for the job outputs that SQL can express. Written for DuckDB, for clarity rather than scale."""

# Expected baseline columns of ``likelihood_scores``. DuckDB has no CRC-32, so it is computed bitwise over the id's digits.
UNIGRAM_BASELINE = r"""
WITH texts AS (
    SELECT doc_id,
           xor(list_reduce(
               flatten([[ord(digit) >> place & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
               lambda crc, input: xor(crc >> 1, IF(xor(crc, input) & 1 = 1, 3988292384, 0)),
               4294967295
           ), 4294967295) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [' end']) AS token FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

# Expected output of ``embedding_duplicates``, computed by brute-force pairwise comparison.
EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE IF(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(partner) AS component_id, vec_id = min(partner) AS kept
FROM reached
GROUP BY vec_id
"""

# Expected output of ``warc_round_trip``. Every five hex digits of the SHA-1 map to four Base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[digit + 1]
           FOR digit IN [('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> 15 - n % 4 * 5 & 31 FOR n IN range(32)]
       ], '') AS payload_digest,
       IF(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
"""
