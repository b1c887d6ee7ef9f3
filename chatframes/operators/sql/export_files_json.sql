SELECT f.workspace, f.channel_id, f.page_no, f.pos,
  json_merge_patch('{}', json_object('filetype', filetype, 'id', f.file_id, 'title', title, 'url_private', url_private,
    'external_type', external_type, 'timestamp', f.timestamp, 'pretty_type', pretty_type, 'name', name,
    'mimetype', mimetype, 'permalink', permalink, 'created', created, 'mode', mode,
    'thumb_360', thumb_360, 'thumb_pdf', thumb_pdf, 'thumb_video', thumb_video)) AS json
FROM ({{message_files}}) f
JOIN ({{share_comments}}) s ON f.workspace = s.workspace AND f.channel_id = s.channel_id AND f.page_no = s.page_no AND f.pos = s.pos
