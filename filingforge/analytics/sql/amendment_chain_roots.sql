-- uses: documents_latest
WITH RECURSIVE descent AS (
    SELECT doc_id, doc_id AS root_doc_id, 0 AS depth, if(parent_doc_id IS NULL, 'complete', 'broken') AS status
    FROM documents_latest WHERE parent_doc_id IS NULL OR parent_doc_id NOT IN (SELECT doc_id FROM documents_latest)
    UNION ALL
    SELECT child.doc_id, root_doc_id, depth + 1, status
    FROM descent JOIN documents_latest child ON child.parent_doc_id = descent.doc_id
)
SELECT doc_id, root_doc_id, depth, coalesce(status, 'loop') AS chain_status
FROM documents_latest LEFT JOIN descent USING (doc_id)
