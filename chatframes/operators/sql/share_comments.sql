-- Qualifying shares with references of all file comments on the same file in the same channel.
SELECT s.workspace, s.channel_id, s.page_no, s.pos, s.file_id,
       len(coalesce(c.comments, []))::INTEGER AS comment_count, coalesce(c.comments, []) AS comments
FROM (
  SELECT workspace, channel_id, page_no, pos,
         CASE WHEN json_type(msg, '$.file.id') = 'VARCHAR' THEN json_extract_string(msg, '$.file.id')
              ELSE 'empty-file-id' END AS file_id
  FROM ({{history_message_facts}})
  WHERE is_message AND subtype_s = 'file_share' AND json_type(msg, '$.file') = 'OBJECT' AND username_s <> ''
) s LEFT JOIN (
  SELECT workspace, channel_id, fid AS file_id, list(ref ORDER BY page_no, pos) AS comments FROM (
    SELECT workspace, channel_id, page_no, pos, json_extract_string(msg, '$.file.id') AS fid,
      CASE WHEN json_type(msg, '$.comment') = 'OBJECT' AND json_type(msg, '$.comment.id') = 'VARCHAR'
                AND json_type(msg, '$.comment.timestamp') IN ('BIGINT', 'UBIGINT')
                AND json_type(msg, '$.comment.user') = 'VARCHAR'
           THEN {'id': json_extract_string(msg, '$.comment.id'),
                 'timestamp': json_extract(msg, '$.comment.timestamp')::BIGINT,
                 'user': json_extract_string(msg, '$.comment.user')}
           ELSE {'id': '', 'timestamp': 0::BIGINT, 'user': ''} END AS ref
    FROM ({{history_message_facts}})
    WHERE is_message AND subtype_s = 'file_comment' AND json_type(msg, '$.file.id') = 'VARCHAR'
  ) GROUP BY ALL
) c ON s.workspace = c.workspace AND s.channel_id = c.channel_id AND s.file_id = c.file_id
