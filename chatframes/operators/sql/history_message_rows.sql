-- Object elements of messages[] on accepted parsed history pages, with position.
SELECT workspace, channel_id, page_no, pos, page_id, fetched_at, msg FROM (
  SELECT workspace, channel_id, page_no, page_id, fetched_at,
         unnest(items) AS msg, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT *, json_extract(j, '$.messages[*]') AS items
        FROM ({{accepted_page_rows}})
        WHERE source = 'history_pages' AND parsed AND json_type(j, '$.messages') = 'ARRAY')
) WHERE json_type(msg) = 'OBJECT'
