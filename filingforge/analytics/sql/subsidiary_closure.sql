-- uses: active_filings
WITH RECURSIVE links AS (
    SELECT DISTINCT filer_code AS owner, trim(piece, ' ') AS owned
    FROM active_filings, unnest(split(subsidiary_code, ',')) AS pieces(piece) WHERE owned NOT IN ('', owner)
), paths(parent_code, subsidiary_code, depth) USING KEY (parent_code, subsidiary_code) AS (
    SELECT owner, owned, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.parent_code, owned, p.depth + 1
    FROM paths p JOIN links ON owner = p.subsidiary_code
    ANTI JOIN recurring.paths known ON known.parent_code = p.parent_code AND known.subsidiary_code = owned
    WHERE owned != p.parent_code
)
SELECT * FROM paths
