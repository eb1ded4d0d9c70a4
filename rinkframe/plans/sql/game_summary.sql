SELECT game_id, season,
       TRY_CAST(json_extract_string(body, '$.gameDate') AS DATE) AS game_date,
       TRY_CAST(json_extract_string(body, '$.startTimeUTC') AS TIMESTAMP) AS start_time_utc,
       json_extract_string(body, '$.homeTeam.abbrev') AS home_abbrev,
       json_extract_string(body, '$.awayTeam.abbrev') AS away_abbrev,
       CAST(json_extract(body, '$.homeTeam.score') AS INTEGER) AS home_score,
       CAST(json_extract(body, '$.awayTeam.score') AS INTEGER) AS away_score,
       CAST(json_extract(body, '$.homeTeam.sog') AS INTEGER) AS home_sog,
       CAST(json_extract(body, '$.awayTeam.sog') AS INTEGER) AS away_sog,
       CAST(json_extract(body, '$.otInUse') AS BOOLEAN) AS ot_in_use,
       CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN) AS shootout_in_use,
       CASE WHEN CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN)
            THEN CAST(json_extract(body, '$.homeTeam.shootoutGoals') AS INTEGER) END AS home_shootout_goals,
       CASE WHEN CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN)
            THEN CAST(json_extract(body, '$.homeTeam.shootoutAttempts') AS INTEGER) END AS home_shootout_attempts,
       CASE WHEN CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN)
            THEN CAST(json_extract(body, '$.awayTeam.shootoutGoals') AS INTEGER) END AS away_shootout_goals,
       CASE WHEN CAST(json_extract(body, '$.shootoutInUse') AS BOOLEAN)
            THEN CAST(json_extract(body, '$.awayTeam.shootoutAttempts') AS INTEGER) END AS away_shootout_attempts
FROM games
