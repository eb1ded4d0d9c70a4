SELECT season, shot_type,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 0), 0.0) AS bin_0,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 5), 0.0) AS bin_5,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 10), 0.0) AS bin_10,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 15), 0.0) AS bin_15,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 20), 0.0) AS bin_20,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 25), 0.0) AS bin_25,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 30), 0.0) AS bin_30,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 35), 0.0) AS bin_35,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 40), 0.0) AS bin_40,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 45), 0.0) AS bin_45,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 50), 0.0) AS bin_50,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 55), 0.0) AS bin_55,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 60), 0.0) AS bin_60,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 65), 0.0) AS bin_65,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 70), 0.0) AS bin_70,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 75), 0.0) AS bin_75,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 80), 0.0) AS bin_80,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 85), 0.0) AS bin_85,
       coalesce(max(goal_rate) FILTER (WHERE bin_lo = 90), 0.0) AS bin_90
FROM (SELECT season, shot_type, CAST(ceil(distance / 5) * 5 - 5 AS INTEGER) AS bin_lo,
             (count(*) FILTER (WHERE event_type = 'goal')) / CAST(count(*) AS DOUBLE) AS goal_rate
      FROM shots
      WHERE shot_type IS NOT NULL AND distance > 0 AND distance <= 95
      GROUP BY ALL)
GROUP BY season, shot_type
