-- The accepted response per page request, with its body and parse flag.
SELECT * EXCLUDE (rn, first_no) FROM (
  SELECT *, min(page_no) OVER (PARTITION BY source, workspace, channel_id, cursor) AS first_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY source, workspace, channel_id, page_no
                                 ORDER BY fetched_at, page_id) AS rn
    FROM ({{landed_pages}}) WHERE status = 200
  ) WHERE rn = 1
) WHERE cursor = '' OR page_no = first_no
