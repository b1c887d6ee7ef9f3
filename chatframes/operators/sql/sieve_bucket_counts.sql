SELECT workspace, channel_id, count(*) AS messages,
  sum(CASE WHEN NOT is_message THEN 1 ELSE 0 END) AS non_message,
  sum(bot::INT) AS bot, sum(ua::INT) AS user_attachment, sum(fs::INT) AS file_share,
  sum(fc::INT) AS file_comment, sum(other::INT) AS other,
  sum(CASE WHEN NOT (bot OR ua OR fs OR fc OR other) THEN 1 ELSE 0 END) AS unrouted,
  sum(CASE WHEN is_message THEN len(all_mentions) ELSE 0 END) AS mentions
FROM (
  SELECT *,
    is_message AND coalesce(subtype_s = 'bot_message', false) AS bot,
    is_message AND coalesce(json_type(msg, '$.attachments') = 'ARRAY', false)
      AND subtype_s IS NULL AND bot_id_s IS NULL AS ua,
    is_message AND coalesce(subtype_s = 'file_share', false) AND coalesce(json_type(msg, '$.file') = 'OBJECT', false)
      AND coalesce(username_s <> '', false) AS fs,
    is_message AND coalesce(subtype_s = 'file_comment', false) AS fc,
    is_message AND NOT coalesce(subtype_s IN ('file_share', 'file_comment', 'bot_message'), false) AS other
  FROM ({{history_message_facts}})
)
GROUP BY ALL
