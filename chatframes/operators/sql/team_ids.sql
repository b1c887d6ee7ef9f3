SELECT w.workspace, coalesce(t.team_id, '') AS team_id
FROM (SELECT DISTINCT workspace FROM team_pages) w
LEFT JOIN (SELECT workspace, arg_min(CASE WHEN json_type(j, '$.team.id') = 'VARCHAR' THEN json_extract_string(j, '$.team.id') END, page_no) AS team_id
           FROM ({{accepted_page_rows}}) WHERE source = 'team_pages' AND parsed GROUP BY workspace) t
  ON w.workspace = t.workspace
