"""Reference SQL for the jobs, in DuckDB's dialect, over the raw feed tables.

Each `sql/<job>.sql` file holds the final SELECT of one job; `feed_views.sql`
holds the shared definitions (current games, plays, players, shots, grids)
they build on. The statements are an independent second statement of what
the jobs return, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SHARED = "feed_views.sql"


def _read(name: str) -> str:
    return resources.files("rinkframe.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Job name to a complete DuckDB statement over `game_feed`, `player_feed`, `legacy_shot_lines`."""
    shared = "\n".join(line for line in _read(SHARED).splitlines() if not line.startswith("--"))
    folder = resources.files("rinkframe.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if not entry.name.endswith(".sql") or entry.name == SHARED:
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[entry.name[: -len(".sql")]] = f"WITH {shared}\n{body}"
    return out
