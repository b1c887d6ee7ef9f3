SELECT workspace, page_no, pos, id, name, name_normalized, creator, created, num_members,
       len(members)::INTEGER AS member_count, is_archived, is_private, is_general, topic, purpose, previous_names
FROM ({{channel_records}}) WHERE coalesce(valid, false)
