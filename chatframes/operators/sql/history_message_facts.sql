-- Per history message: typed fields, eligibility and mined mention lists.
SELECT *, list_concat(list_concat(text_mentions, share_mentions), comment_mentions) AS all_mentions
FROM (
  SELECT *,
    CASE WHEN eligible AND text_s IS NOT NULL
         THEN regexp_extract_all(text_s, '<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>', 1)
         ELSE []::VARCHAR[] END AS text_mentions,
    CASE WHEN (eligible OR coalesce(subtype_s = 'file_share', false)) AND ic_s IS NOT NULL
         THEN regexp_extract_all(ic_s, '<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>', 1)
         ELSE []::VARCHAR[] END AS share_mentions,
    CASE WHEN (eligible OR coalesce(subtype_s = 'file_comment', false)) AND cc_s IS NOT NULL
         THEN regexp_extract_all(cc_s, '<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>', 1)
         ELSE []::VARCHAR[] END AS comment_mentions
  FROM (
    SELECT *,
      subtype_s IS NULL OR subtype_s NOT IN (SELECT DISTINCT trim(subtype) FROM blocked_subtypes) AS eligible,
      CASE WHEN regexp_full_match(ts_s, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
           THEN make_timestamp(CAST(CAST(ts_s AS DECIMAL(20,6)) * 1000000 AS BIGINT)) END AS event_time
    FROM (
      SELECT m.*,
        CASE WHEN json_type(msg, '$.type') = 'VARCHAR' THEN json_extract_string(msg, '$.type') END AS type_s,
        CASE WHEN json_type(msg, '$.subtype') = 'VARCHAR' THEN json_extract_string(msg, '$.subtype') END AS subtype_s,
        CASE WHEN json_type(msg, '$.text') = 'VARCHAR' THEN json_extract_string(msg, '$.text') END AS text_s,
        CASE WHEN json_type(msg, '$.ts') = 'VARCHAR' THEN json_extract_string(msg, '$.ts') END AS ts_s,
        CASE WHEN json_type(msg, '$.user') = 'VARCHAR' THEN json_extract_string(msg, '$.user') END AS user_s,
        CASE WHEN json_type(msg, '$.username') = 'VARCHAR' THEN json_extract_string(msg, '$.username') END AS username_s,
        CASE WHEN json_type(msg, '$.bot_id') = 'VARCHAR' THEN json_extract_string(msg, '$.bot_id') END AS bot_id_s,
        CASE WHEN json_type(msg, '$.file.initial_comment.comment') = 'VARCHAR'
             THEN json_extract_string(msg, '$.file.initial_comment.comment') END AS ic_s,
        CASE WHEN json_type(msg, '$.comment.comment') = 'VARCHAR'
             THEN json_extract_string(msg, '$.comment.comment') END AS cc_s,
        coalesce(json_type(msg, '$.type') = 'VARCHAR' AND json_extract_string(msg, '$.type') = 'message', false) AS is_message
      FROM ({{history_message_rows}}) m
    )
  )
)
