SELECT workspace, channel_id, page_no, pos, page_id, msg FROM ({{history_message_rows}})
