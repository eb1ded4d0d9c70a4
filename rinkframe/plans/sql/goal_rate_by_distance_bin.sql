SELECT s.season, CAST(b.bin_lo AS INTEGER) AS bin_lo,
       coalesce(c.shots, 0) AS shots, coalesce(c.goals, 0) AS goals,
       c.goals / CAST(c.shots AS DOUBLE) AS goal_rate
FROM (SELECT DISTINCT season FROM shots) s
CROSS JOIN range(0, 105, 5) b(bin_lo)
LEFT JOIN (SELECT season, CAST(floor(distance / 5) * 5 AS INTEGER) AS bin_lo, count(*) AS shots,
                  count(*) FILTER (WHERE event_type = 'goal') AS goals
           FROM shots WHERE distance IS NOT NULL AND distance < 105 GROUP BY ALL) c
  ON c.season = s.season AND c.bin_lo = b.bin_lo
