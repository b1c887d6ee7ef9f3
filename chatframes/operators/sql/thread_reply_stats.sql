SELECT r.workspace, r.channel_id, r.page_no, r.pos, coalesce(f.ts_s, 'empty-timestamp') AS ts,
       count(*)::INTEGER AS listed, f.declared,
       count(DISTINCT CASE WHEN r."user" <> '' THEN r."user" END)::INTEGER AS repliers,
       coalesce(f.declared <> count(*), false) AS mismatch
FROM ({{message_replies}}) r
JOIN (SELECT workspace, channel_id, page_no, pos, ts_s,
             CASE WHEN json_type(msg, '$.reply_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(msg, '$.reply_count')::BIGINT END AS declared
      FROM ({{history_message_facts}}) WHERE is_message) f
  ON r.workspace = f.workspace AND r.channel_id = f.channel_id AND r.page_no = f.page_no AND r.pos = f.pos
GROUP BY r.workspace, r.channel_id, r.page_no, r.pos, f.ts_s, f.declared
