SELECT workspace, channel_id, page_no, pos,
       json_merge_patch(msg, json_object('page_fetched_at', strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ'))) AS msg
FROM ({{history_message_rows}})
