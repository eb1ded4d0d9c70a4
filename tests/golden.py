"""A hand-built game with known answers, and helpers to turn it into feed rows.

Teams, players and plays are invented for the tests. Home is team 10
'Alphas' (shooter 1 Ann, goalie 8 Gil); away is team 20 'Betas' (shooter 2 Bo,
goalie 9 Hal). Player 7 has no profile. Play n happens at minute n.
"""

from __future__ import annotations

import datetime as dt
import json

GAME_ID = 20160200001
HOME, AWAY = 10, 20

# event, period, type, side, code, x, y, shot type, goalie
SHOTS = [
    (1, 1, "shot-on-goal", "home", "1551", -86, 4, "wrist", 9),
    (2, 1, "goal", "away", "1541", 89, 0, "wrist", 8),
    (3, 1, "shot-on-goal", "home", "1541", 30, 10, "slap", 9),
    (4, 2, "shot-on-goal", "home", "1451", 100, -42, "snap", 9),
    (5, 2, "shot-on-goal", "away", "1551", 0, 42, "slap", 8),
    (6, 3, "shot-on-goal", "away", "0651", 80, 12, "wrist", 8),
    (7, 3, "goal", "home", "0651", -59, -40, "wrist", None),
    (8, 3, "shot-on-goal", "home", "1551", None, None, "backhand", 7),
    (9, 4, "shot-on-goal", "away", "1331", -77, 5, None, 8),
    (10, 5, "goal", "home", "1010", 81, 6, "backhand", 9),
]

EXPECTED_STRENGTH = {
    1: "Even Strength", 2: "Power Play", 3: "Shorthanded", 4: "Power Play", 5: "Even Strength",
    6: "Empty Net Power Play", 7: "Shorthanded", 8: "Even Strength", 9: "Even Strength",
    10: "Empty Net Power Play",
}
EXPECTED_EMPTY_NET = {7, 8}
EXPECTED_DISTANCE = {
    1: 5.0, 2: 0.0, 3: 59.841457, 4: 43.416587, 5: 98.412398, 6: 15.0, 7: 50.0, 8: None,
    9: 13.0, 10: 10.0,
}
# (lat_bin, depth_bin) of the shots that reach the grid, by side.
HOME_CELLS = {(23, 43), (0, 49), (1, 29)}
AWAY_CELLS = {(21, 44), (27, 40), (23, 38)}


def _play(event, period, kind, side, code, x, y, shot_type, goalie):
    details = {"eventOwnerTeamId": HOME if side == "home" else AWAY}
    if x is not None:
        details["xCoord"] = x
    if y is not None:
        details["yCoord"] = y
    if shot_type is not None:
        details["shotType"] = shot_type
    if goalie is not None:
        details["goalieInNetId"] = goalie
    shooter = 1 if side == "home" else 2
    details["scoringPlayerId" if kind == "goal" else "shootingPlayerId"] = shooter
    return {
        "eventId": event,
        "sortOrder": event,
        "timeInPeriod": f"{event:02d}:00",
        "periodDescriptor": {"number": period},
        "situationCode": code,
        "typeDescKey": kind,
        "details": details,
    }


def game_document(game_id: int = GAME_ID, shots=SHOTS, with_extras: bool = True) -> dict:
    plays = [_play(*s) for s in shots]
    if with_extras:
        plays += [
            {"eventId": 11, "sortOrder": 11, "timeInPeriod": "11:00", "periodDescriptor": {"number": 5},
             "situationCode": "1551", "typeDescKey": "faceoff",
             "details": {"xCoord": 0, "yCoord": 0, "eventOwnerTeamId": HOME}},
            {"eventId": 12, "sortOrder": 12, "timeInPeriod": "12:00", "periodDescriptor": {"number": 5},
             "situationCode": "1551", "typeDescKey": "missed-shot",
             "details": {"xCoord": 70, "yCoord": 3, "eventOwnerTeamId": AWAY, "shootingPlayerId": 2}},
            {"eventId": 13, "sortOrder": 13, "timeInPeriod": "20:00", "periodDescriptor": {"number": 5},
             "situationCode": "1551", "typeDescKey": "period-end"},
        ]
    return {
        "id": game_id,
        "gameDate": "2016-10-12",
        "startTimeUTC": "2016-10-12T23:00:00Z",
        "gameState": "OFF",
        "otInUse": True,
        "shootoutInUse": True,
        "homeTeam": {"id": HOME, "abbrev": "ALP", "name": {"default": "Alphas"}, "score": 3, "sog": 6,
                     "shootoutGoals": 1, "shootoutAttempts": 3},
        "awayTeam": {"id": AWAY, "abbrev": "BET", "name": {"default": "Betas"}, "score": 1, "sog": 4,
                     "shootoutGoals": 0, "shootoutAttempts": 3},
        "plays": plays,
    }


def feed_row(doc, game_id=GAME_ID, status=200, at=dt.datetime(2024, 7, 1, 12, 0), season=2016, body=None):
    text = body if body is not None else (json.dumps(doc) if doc is not None else None)
    return (f"season_{season}_{game_id}.json", game_id, season, at, status, text)


PLAYERS = [(1, "Ann"), (2, "Bo"), (8, "Gil"), (9, "Hal")]


def player_rows(at=dt.datetime(2024, 7, 1, 9, 0)):
    return [
        (pid, at, 200, json.dumps({"playerId": pid, "firstName": {"default": name},
                                   "lastName": {"default": "Test"}, "position": "C"}))
        for pid, name in PLAYERS
    ]
