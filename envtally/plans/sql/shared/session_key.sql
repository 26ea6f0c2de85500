-- The key of `day`, `env_name` and `user_id`: the hash of their JSON in pure ASCII.
sha256(array_to_string([
    CASE WHEN piece[1:2] = '\u' THEN lower(piece)
         WHEN unicode(piece) < 127 THEN piece
         WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
         ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024)
    END
    FOR piece IN regexp_extract_all(
        json_object('day', day::VARCHAR, 'env_name', env_name, 'user_id', user_id)::VARCHAR,
        '(?s)\\u....|\\.|.')
], ''))
