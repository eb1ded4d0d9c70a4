"""rinkframe: ice-hockey play-by-play analytics as Spark jobs.

Raw fetches of game documents and player profiles go in; current games, a
typed shot table, a player dimension, scoring-rate tables and team shot maps
come out. Every operator is a DataFrame transformation; `rinkframe.plans.jobs`
holds runnable jobs of (spark, source_dir).
"""

__version__ = "0.1.0"
