SELECT source, workspace, channel_id, page_no, page_id, fetched_at, parsed
FROM ({{accepted_page_rows}})
