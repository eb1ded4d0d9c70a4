SELECT 'season_' || season || '_' || game_id || '.csv' AS file_name,
       CAST(game_id AS VARCHAR) AS id,
       coalesce(CAST(sort_order AS VARCHAR), '') AS sort_order,
       coalesce(time_in_period, '') AS time,
       coalesce(CAST(period AS VARCHAR), '') AS period,
       coalesce(CAST(event_id AS VARCHAR), '') AS event_id,
       coalesce(team, '') AS team,
       coalesce(event_type, '') AS type,
       '(' || CASE WHEN x IS NULL THEN 'None' WHEN x = floor(x) THEN CAST(CAST(x AS BIGINT) AS VARCHAR) ELSE CAST(x AS VARCHAR) END
       || ', ' || CASE WHEN y IS NULL THEN 'None' WHEN y = floor(y) THEN CAST(CAST(y AS BIGINT) AS VARCHAR) ELSE CAST(y AS VARCHAR) END
       || ')' AS coordinates,
       coalesce(shooter_name, '') AS shooter_id,
       coalesce(goalie_name, '') AS goalie_id,
       coalesce(shot_type, '') AS shot_type,
       CASE WHEN empty_net THEN 'True' ELSE 'False' END AS empty_net,
       coalesce(strength, '') AS force_type,
       CASE WHEN is_home THEN 'True' ELSE 'False' END AS home
FROM shots
