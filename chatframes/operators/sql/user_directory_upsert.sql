SELECT workspace, id, team_id, name, real_name, display_name, email, deleted, is_bot, is_admin, page_id
FROM ({{user_records}}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY workspace, id ORDER BY fetched_at DESC, page_no DESC, pos DESC) = 1
