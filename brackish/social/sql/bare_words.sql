-- The column `text` without emoji, punctuation and underscores.
text.regexp_replace({{emoji_pattern}}, ' ', 'g')
    .regexp_replace('[^\p{L}\p{N}_\t-\r\x85\p{Z}]', ' ', 'g')
    .replace('_', '')
