"""A synthetic league of three teams and eight games, written as JSON and CSV landing files."""

import json
import os
from pathlib import Path
from typing import NamedTuple

from tests.builders import (
    at,
    competition,
    make_competitor,
    details,
    make_directory_body,
    event,
)

FETCHED_AT = at("2023-07-01T12:00")
TEAM_IDS = {"HAR": 10, "ML": 20, "MES": 30}


class Game(NamedTuple):
    game_id: int
    date: str
    home: str
    away: str
    venue: str
    attendance: int | None
    scores: tuple[int | None, int | None]
    notes: tuple[str, ...] = ()


SEASON_GAMES = (
    Game(
        101,
        "2023-04-02T02:10Z",
        "HAR",
        "ML",
        "Harbor Park",
        30000,
        (5, 3),
        ("Opener", "Rain"),
    ),
    Game(102, "2023-04-03T20:10Z", "HAR", "ML", "Harbor Park", 0, (0, 0), (" ",)),
    Game(103, "2023-05-06T17:05Z", "ML", "HAR", "Mill Field", 0, (2, 4)),
    Game(104, "2023-05-06T21:05Z", "ML", "HAR", "Mill Field", 22000, (6, 1)),
    Game(105, "2023-06-24T17:10Z", "HAR", "MES", "Kings Ground", 45000, (1, 2)),
    Game(106, "2023-06-26T23:10Z", "MES", "ML", "Harbor Park", 12000, (3, 3)),
    # Boundary cases: one game starts exactly five hours before FETCHED_AT, the next a minute later.
    Game(107, "2023-07-01T07:00Z", "MES", "HAR", "Mesa Dome", 9000, (7, 0)),
    Game(108, "2023-07-01T07:01Z", "ML", "MES", "To Be Announced", None, (None, None)),
)

TEAM_DETAILS = (
    details(10, "HAR", "1", "Harbor Park", capacity=40000),
    details("20", "ML", 2, "Mill Field", capacity=20000, zipCode="01234"),
    details(30, "MES", 3, "Mesa Dome", capacity=0),
)

MANUAL_FILES = {
    "manual_venues/neutral.csv": "venue_id,name,capacity\n-1,Kings Ground,50000\n",
    "venue_timezones/zones.csv": (
        "venue_id,city,timezone\n1,,US/Pacific\n2,,US/Eastern\n3,,US/Arizona\n-1,,Europe/London\n"
    ),
    "csv_files/table_name=promotions/2023.csv": (
        "venue_id,team_abbr,game_date_local,event,short_desc\n"
        "1,HAR,2023-04-01,Cap Night,Caps\n"
        "1,HAR,2023-04-01,Cap Night,Other\n"
        "2,ML,2023-05-06,Dog Day,\n"
        '1,HAR,2023-06-24,"Watch" Party,\n'
        "1,HAR,2023-09-29,Finale,\n"
    ),
    "csv_files/table_name=game_revenue/2023.csv": (
        "game_id,revenue\r\n101,900000\r\n101,1\r\n103,5000\r\n999,1"
    ),
}


def write_league_files(
    landing_dir: Path, games: tuple[Game, ...] = SEASON_GAMES
) -> str:
    """Write the league's landing files, overwriting those from any previous call."""
    write_landing_file(
        landing_dir,
        "team_directory/league_id=1/teams.json",
        make_directory_body(*TEAM_IDS),
    )
    for team in TEAM_DETAILS:
        abbr = team["abbreviation"]
        events = [_make_event(game) for game in games if abbr in (game.home, game.away)]
        write_landing_file(
            landing_dir,
            f"team_details/abbr={abbr}/team.json",
            json.dumps({"team": team}, indent=2),
        )
        write_landing_file(
            landing_dir,
            f"team_schedules/abbr={abbr}/schedule.json",
            json.dumps({"events": events}),
        )
    for relative_path, content in MANUAL_FILES.items():
        write_landing_file(landing_dir, relative_path, content)
    return str(landing_dir)


def write_landing_file(landing_dir: Path, relative_path: str, content: str) -> None:
    """Write a landing file and set its access and modification times to FETCHED_AT."""
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (FETCHED_AT.timestamp(),) * 2)


def _make_event(game: Game) -> dict:
    sides = zip((game.home, game.away), ("home", "away"), game.scores)
    competitors = [
        make_competitor(TEAM_IDS[abbr], abbr, side, score)
        for abbr, side, score in sides
    ]
    competition_payload = competition(
        game.venue, game.attendance, *competitors, notes=game.notes
    )
    return event(str(game.game_id), game.date, competition_payload)
