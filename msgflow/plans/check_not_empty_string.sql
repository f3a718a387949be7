SELECT id, content FROM messages WHERE trim(content, ' ') = ''
