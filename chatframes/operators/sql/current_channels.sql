-- The winning record per (workspace, channel id), with its members.
SELECT * FROM ({{channel_records}}) WHERE coalesce(valid, false)
QUALIFY row_number() OVER (PARTITION BY workspace, id ORDER BY fetched_at DESC, page_no DESC, pos DESC) = 1
