-- Matches the longest listed emoji.
SELECT coalesce(string_agg(regexp_escape(emoji), '|' ORDER BY length(emoji) DESC), '[^\s\S]')
FROM emoji_names
WHERE emoji <> ''
