-- What the three base rules find in every document: a count per kind, and a digest of the spans in order.
WITH rules (place, kind, pattern, part, min_length) AS (
    VALUES
        (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 6),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
        (3, 'hex', '[0-9a-f]+', 0, 24)
),
matches AS (
    SELECT
        doc_id,
        place,
        kind,
        min_length,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS number,
        length(unnest(string_split_regex(text, pattern))) AS gap,
        length(unnest(regexp_extract_all(text, pattern))) AS size,
        length(unnest(regexp_extract_all(text, pattern, part))) AS part_size
    FROM documents, rules
),
spans AS (
    SELECT *, sum(gap + size) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM matches
    QUALIFY part_size >= min_length
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(
        coalesce(string_agg(kind || ':' || (stop - size) || ':' || stop, ',' ORDER BY stop - size, place), '')
    ) AS base_sha256
FROM documents
LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
