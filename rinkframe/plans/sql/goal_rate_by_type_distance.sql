SELECT season, shot_type, CAST(ceil(distance / 5) * 5 - 5 AS INTEGER) AS bin_lo, count(*) AS shots,
       count(*) FILTER (WHERE event_type = 'goal') AS goals,
       (count(*) FILTER (WHERE event_type = 'goal')) / CAST(count(*) AS DOUBLE) AS goal_rate
FROM shots
WHERE shot_type IS NOT NULL AND distance > 0 AND distance <= 95
GROUP BY ALL
