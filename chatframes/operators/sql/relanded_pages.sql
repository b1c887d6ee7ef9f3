SELECT source, workspace, channel_id, page_no, count(*) AS copies, count(DISTINCT page_id) AS distinct_ids,
       count(DISTINCT coalesce(md5(body), '')) = 1 AS same_body,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM ({{landed_pages}}) WHERE status = 200
GROUP BY source, workspace, channel_id, page_no HAVING count(*) > 1
