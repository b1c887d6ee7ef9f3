SELECT workspace, id, name, created, num_members, len(members)::INTEGER AS member_count, is_archived, is_private, page_id
FROM ({{channel_records}}) WHERE coalesce(valid, false)
QUALIFY row_number() OVER (PARTITION BY workspace, id ORDER BY fetched_at DESC, page_no DESC, pos DESC) = 1
