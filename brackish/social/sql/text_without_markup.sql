-- The column `text` without links and tags.
text.regexp_replace('http[^\t-\r\x85\p{Z}]+', '', 'g')
    .regexp_replace('bit[^\n]ly/[^\t-\r\x85\p{Z}]+', '', 'g')
    .replace('[link]', '')
    .regexp_replace('<[^>\n]*>', '', 'g')
