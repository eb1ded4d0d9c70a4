SELECT game_id,
       CAST(regexp_extract(file_name, 'season_([0-9]{4})', 1) AS INTEGER) AS season,
       TRY_CAST(json_extract_string(body, '$.gameDate') AS DATE) AS game_date,
       TRY_CAST(json_extract_string(body, '$.startTimeUTC') AS TIMESTAMP) AS start_time_utc,
       game_state,
       CAST(json_extract(body, '$.homeTeam.id') AS BIGINT) AS home_team_id,
       CAST(json_extract(body, '$.awayTeam.id') AS BIGINT) AS away_team_id,
       json_extract_string(body, '$.homeTeam.name.default') AS home_team,
       json_extract_string(body, '$.awayTeam.name.default') AS away_team,
       CAST(json_extract(body, '$.otInUse') AS BOOLEAN) AS ot_in_use,
       CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN) AS shootout_in_use,
       n_plays
FROM games
WHERE season BETWEEN 2016 AND 2023
