"""Independent DuckDB SQL reference implementations of some corpus queries, used for expected results in tests."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first(doc_id) OVER by_standing AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_standing = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW by_standing AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)"""
