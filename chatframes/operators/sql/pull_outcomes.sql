-- How each fetch target's pull ended, judged on its last requested page.
SELECT c.source, c.workspace, c.channel_id, c.responses, c.retries, coalesce(a.accepted, 0) AS accepted, c.last_page_no,
  CASE WHEN l.page_id IS NULL THEN 'http_error'
       WHEN NOT l.parsed THEN 'unparsable'
       WHEN NOT coalesce(l.ok, false) THEN 'not_ok'
       WHEN l.next_cursor <> '' AND EXISTS (SELECT 1 FROM ({{landed_pages}}) x WHERE x.source = c.source
            AND x.workspace = c.workspace AND x.channel_id = c.channel_id AND x.cursor = l.next_cursor) THEN 'cursor_loop'
       WHEN l.next_cursor <> '' THEN 'stopped'
       ELSE 'complete' END AS outcome
FROM (SELECT source, workspace, channel_id, count(DISTINCT page_id) AS responses,
             count(DISTINCT CASE WHEN status = 429 THEN page_id END) AS retries, max(page_no) AS last_page_no
      FROM ({{landed_pages}}) GROUP BY ALL) c
LEFT JOIN (SELECT source, workspace, channel_id, count(*) AS accepted FROM ({{accepted_page_rows}}) GROUP BY ALL) a
  ON a.source = c.source AND a.workspace = c.workspace AND a.channel_id = c.channel_id
LEFT JOIN (
  SELECT source, workspace, channel_id, page_no, page_id, parsed,
         CASE WHEN parsed AND json_type(j, '$.ok') = 'BOOLEAN' THEN json_extract(j, '$.ok')::BOOLEAN END AS ok,
         CASE WHEN parsed AND json_type(j, '$.response_metadata.next_cursor') = 'VARCHAR'
              THEN json_extract_string(j, '$.response_metadata.next_cursor') END AS next_cursor
  FROM ({{landed_pages}}) WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY source, workspace, channel_id, page_no ORDER BY fetched_at, page_id) = 1
) l ON l.source = c.source AND l.workspace = c.workspace AND l.channel_id = c.channel_id AND l.page_no = c.last_page_no
