SELECT call_id, item_no, call_target AS search_word, item->>'id' AS artist_id, item->>'name' AS artist_name,
       item->>'type' AS artist_type, try_cast(item->>'score' AS BIGINT) AS score, item->>'$.area.name' AS area_name
FROM ${response_records}
WHERE endpoint = 'artist'
