WITH pages AS (
    SELECT *, if(json_valid(body), body, 'null') AS reply, coalesce(json_type(reply, '$.results'), 'NULL') AS kind,
        json_extract(reply, '$.results[*]') AS entries
    FROM list_replies
), readable AS (
    SELECT * FROM pages
    QUALIFY bool_and(json_type(reply) = 'OBJECT' AND kind IN ('NULL', 'ARRAY')
        AND len(list_filter(entries, lambda entry: json_type(entry) IS DISTINCT FROM 'OBJECT')) = 0)
        OVER (PARTITION BY fetch_date, fetched_at)
)
SELECT fetch_date, fetched_at, entries FROM readable QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY fetch_date)
