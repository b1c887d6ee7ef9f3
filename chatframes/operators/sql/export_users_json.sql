SELECT workspace, page_no, pos,
  json_object('id', id, 'team_id', team_id, 'name', name, 'deleted', deleted, 'is_bot', is_bot, 'is_admin', is_admin,
    'is_owner', is_owner, 'is_primary_owner', is_primary_owner, 'bot_id', bot_id, 'user', "user",
    'first_name', first_name, 'real_name', real_name, 'last_name', last_name, 'display_name', display_name,
    'email', email, 'status_text', status_text, 'status_emoji', status_emoji, 'title', title, 'skype', skype,
    'phone', phone, 'image_72', image_72) AS json
FROM ({{user_directory_load}})
