-- Shares with channel-scope comment references, the initial comment reference last.
SELECT s.workspace, s.channel_id, s.page_no, s.pos, f."user", f.bot_id_s AS bot_id, f.username_s AS username,
       coalesce(f.ts_s, 'empty-timestamp') AS ts, coalesce(f.text_s, 'empty-text') AS text, s.file_id,
       len(list_concat(s.comments, coalesce(i.refs, [])))::INTEGER AS comment_count,
       list_concat(s.comments, coalesce(i.refs, [])) AS comments,
       CASE WHEN i.comment IS NOT NULL
                 AND len(regexp_extract_all(i.comment, '<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>', 1)) > 0
            THEN i.comment ELSE '' END AS comment,
       f.all_mentions AS mentions
FROM ({{share_comments}}) s
JOIN (SELECT workspace, channel_id, page_no, pos, user_s AS "user", bot_id_s, username_s, ts_s, text_s, all_mentions
      FROM ({{history_message_facts}})) f
  ON s.workspace = f.workspace AND s.channel_id = f.channel_id AND s.page_no = f.page_no AND s.pos = f.pos
LEFT JOIN (SELECT workspace, channel_id, page_no, pos, comment,
                  [{'id': comment_id, 'timestamp': timestamp, 'user': "user"}] AS refs
           FROM ({{initial_comments}})) i
  ON s.workspace = i.workspace AND s.channel_id = i.channel_id AND s.page_no = i.page_no AND s.pos = i.pos
