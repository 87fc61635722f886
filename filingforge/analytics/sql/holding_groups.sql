-- uses: active_filings
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([filer_code, issuer_code]) AS code, unnest([issuer_code, filer_code]) AS other
    FROM active_filings WHERE doc_type_code = '350' AND filer_code != issuer_code
), reached AS (
    SELECT code AS start, code FROM links GROUP BY code HAVING code < min(other)
    UNION
    SELECT start, other FROM reached JOIN links USING (code) WHERE other > start
)
SELECT code AS filer_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size, link_count
FROM (SELECT code, min(start) AS group_code FROM reached GROUP BY code)
JOIN (SELECT code, count(*) AS link_count FROM links GROUP BY code) USING (code)
