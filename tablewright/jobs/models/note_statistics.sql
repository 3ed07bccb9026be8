WITH notes AS (
    SELECT id, user_id, regexp_extract_all(note, '[^ \t\r\n]+') AS words,
           list_transform(words, lambda word: length(word)) AS lengths
    FROM raw_orders WHERE note IS NOT NULL
)
SELECT n.id AS order_id, len(words)::INT AS word_count,
       words[list_position(lengths, list_max(lengths))] AS longest_word, u.id IS NOT NULL AS has_account
FROM notes n LEFT JOIN raw_users u ON u.id = n.user_id
