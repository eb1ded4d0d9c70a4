SELECT file_name, game_id, season, fetched_at, status, verdict,
       CASE WHEN verdict = 'valid' THEN coalesce(json_type(body, '$.plays') = 'ARRAY', false) END AS has_plays,
       CASE WHEN verdict = 'valid' AND json_type(body, '$.plays') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.plays') AS INTEGER) END AS n_plays
FROM checked
