SELECT season, rank, shooter_id, shooter_name, goals, shots, goal_rate
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY goals DESC, shots DESC, shooter_id) AS INTEGER) AS rank
  FROM (SELECT s.season, s.shooter_id, p.first_name AS shooter_name, s.shots, s.goals,
               s.goals / CAST(s.shots AS DOUBLE) AS goal_rate
        FROM (SELECT season, shooter_id, count(*) AS shots, count(*) FILTER (WHERE event_type = 'goal') AS goals
              FROM shots WHERE shooter_id IS NOT NULL GROUP BY ALL) s
        LEFT JOIN players p ON p.player_id = s.shooter_id)
)
WHERE rank <= 10
