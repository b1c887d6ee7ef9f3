SELECT w.workspace, coalesce(t.team_id, '') AS team_id,
  CASE WHEN err IS NULL THEN t.name END AS name, CASE WHEN err IS NULL THEN t.domain END AS domain,
  CASE WHEN err IS NULL THEN t.email_domain END AS email_domain, CASE WHEN err IS NULL THEN t.image_132 END AS image_132,
  CASE WHEN err IS NULL THEN e.n END::INTEGER AS emoji_count, err AS error
FROM (SELECT DISTINCT workspace FROM team_pages) w
LEFT JOIN (
  SELECT workspace,
    arg_min(CASE WHEN json_type(j, '$.team.id') = 'VARCHAR' THEN json_extract_string(j, '$.team.id') END, page_no) AS team_id,
    arg_min(CASE WHEN json_type(j, '$.team.name') = 'VARCHAR' THEN json_extract_string(j, '$.team.name') END, page_no) AS name,
    arg_min(CASE WHEN json_type(j, '$.team.domain') = 'VARCHAR' THEN json_extract_string(j, '$.team.domain') END, page_no) AS domain,
    arg_min(CASE WHEN json_type(j, '$.team.email_domain') = 'VARCHAR' THEN json_extract_string(j, '$.team.email_domain') END, page_no) AS email_domain,
    arg_min(CASE WHEN json_type(j, '$.team.icon.image_132') = 'VARCHAR' THEN json_extract_string(j, '$.team.icon.image_132') END, page_no) AS image_132
  FROM ({{accepted_page_rows}}) WHERE source = 'team_pages' AND parsed GROUP BY workspace
) t ON w.workspace = t.workspace
LEFT JOIN (
  SELECT workspace, arg_min(ok, page_no) AS ok, arg_min(n, page_no) AS n FROM (
    SELECT workspace, page_no, json_type(j, '$.emoji') = 'OBJECT' AND coalesce((
             SELECT bool_and(json_type(j, '$.emoji."' || kk || '"') = 'VARCHAR')
             FROM (SELECT unnest(json_keys(j, '$.emoji')) AS kk)), true) AS ok,
           len(json_keys(j, '$.emoji')) AS n
    FROM ({{accepted_page_rows}}) WHERE source = 'emoji_pages' AND parsed
  ) GROUP BY workspace
) e ON w.workspace = e.workspace,
LATERAL (SELECT CASE WHEN t.team_id IS NULL THEN 'team.id' WHEN t.name IS NULL THEN 'team.name'
                     WHEN t.domain IS NULL THEN 'team.domain' WHEN t.email_domain IS NULL THEN 'team.email_domain'
                     WHEN t.image_132 IS NULL THEN 'team.icon.image_132'
                     WHEN NOT coalesce(e.ok, false) THEN 'emoji' END AS err)
