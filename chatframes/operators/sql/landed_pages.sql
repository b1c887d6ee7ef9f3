-- All six page tables in one layout; channel_id is '' where a table has none.
-- j is the body as JSON, null when it is not valid JSON; parsed: a JSON object.
SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM (
SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM (
SELECT 'history_pages' AS source, page_id, workspace, coalesce(channel_id, '') AS channel_id, page_no, cursor, status, fetched_at, body FROM history_pages
UNION ALL SELECT 'legacy_pages', page_id, workspace, coalesce(channel_id, ''), page_no, cursor, status, fetched_at, body FROM legacy_pages
UNION ALL SELECT 'channel_pages', page_id, workspace, '', page_no, cursor, status, fetched_at, body FROM channel_pages
UNION ALL SELECT 'user_pages', page_id, workspace, '', page_no, cursor, status, fetched_at, body FROM user_pages
UNION ALL SELECT 'team_pages', page_id, workspace, '', page_no, cursor, status, fetched_at, body FROM team_pages
UNION ALL SELECT 'emoji_pages', page_id, workspace, '', page_no, cursor, status, fetched_at, body FROM emoji_pages
))
