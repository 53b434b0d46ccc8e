"""Generate a small dataset that covers the edge cases allowed in the inputs.

All data is synthetic, including the corrupt documents and files. Values are drawn from narrow
ranges so that ties, duplicates and boundary cases are common. Any optional value may be missing,
and keys are skewed: one team, one venue and one game id each account for about a third of the rows.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    at,
    competition,
    make_competitor,
    details,
    make_directory_body,
    event,
)
from turnout.schemas import STORED_TABLES

TEAM_ABBRS = {1: "HAR", 2: "ML", 3: "MES", 4: "har", 5: "ÑU", 6: "ML"}
VENUE_NAMES = {
    1: "Harbor Park",
    2: "Mill Field",
    3: "Mesa Dôme",
    -1: 'Kings, "Old" Ground',
}
MISSPELLED_VENUE_NAMES = [
    "harbor  park ",
    "Harbour Parc",
    "Mesa Dome",
    "Mill 🏟ield",
    "Nowhere",
    "",
]
VALID_TIMEZONES = [
    "US/Pacific",
    "America/St_Johns",
    "Australia/Adelaide",
    "Europe/London",
]
INVALID_TIMEZONES = ["PST", "+02:00", "us/eastern", "Eastern Time", "", None]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "提灯 🎬",
]
PROMOTION_TITLES = [
    "Cap Night",
    "cap night ",
    "Dog Day",
    "Élan",
    "élan",
    "🎬 Film",
    "Ｚoo",
    "",
    " ",
]
UNPARSEABLE_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    '{"code": 503}',
    "null",
    "[]",
    '{"events": null}',
]
SEASON_START_TIMES = [
    at("2019-12-20T00:00"),
    at("2021-03-08T02:30"),
    at("2023-10-29T23:00"),
]
FETCH_TIMES = [at("2024-03-10T12:00"), at("2024-03-31T23:59"), at("2024-04-01T00:00")]
FEED_DATES = [
    "2024-03-10T07:00Z",
    "2024-03-10T07:00:01Z",
    "2024-03-10T09:59Z",
    "2024-03-10T10:00Z",
    "2024-03-10T12:00Z",
    "2024-03-01T19:10:30-03:30",
    "2024-03-31T01:00+00:00",
    "2024-02-29T00:00Z",
    "2024-09-01T00:00Z",
]
INVALID_DATES = [
    "TBD",
    "2024-03-01T19:10",
    "2023-02-29T19:10Z",
    "2024-03-01T24:00Z",
    "2024-03-01",
]
INVALID_FIELDS = [
    "1.0",
    " 1",
    "+1",
    "1\n",
    "true",
    "٣",
    "9223372036854775808",
    "2021-02-30",
    "x",
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    return _EdgeCaseGenerator(seed).inputs()


class _EdgeCaseGenerator(Random):
    def inputs(self) -> dict[str, list[dict]]:
        return {
            "games": self.stored(
                "games", [self.game(number) for number in range(1200)]
            ),
            "teams": self.stored(
                "teams", [self.team(number) for number in (*TEAM_ABBRS, 40)]
            ),
            "venues": self.stored(
                "venues", [self.venue(number) for number in (1, 2, 3, 4, -1)]
            ),
            "promotions": self.stored(
                "promotions", [self.promotion() for _ in range(900)]
            ),
            "game_revenue": self.stored(
                "game_revenue", [self.revenue() for _ in range(500)]
            ),
            "incoming_games": self.numbered(
                "row_no", [self.export() for _ in range(400)]
            ),
            "manual_venues": self.numbered("line_no", self.manual_venues()),
            "venue_timezones": self.numbered("line_no", self.timezones()),
            "csv_files": self.numbered("file_id", [self.csv_file() for _ in range(60)]),
            "team_directory": self.numbered(
                "doc_id", [self.directory() for _ in range(12)]
            ),
            "team_details": self.numbered(
                "doc_id", [self.details() for _ in range(40)]
            ),
            "team_schedules": self.numbered(
                "doc_id", [self.schedule() for _ in range(40)]
            ),
        }

    def sometimes(self, default, *alternatives, chance: float = 0.08):
        return self.choice(alternatives) if self.random() < chance else default

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_nulls(self, row: dict, required=()) -> dict:
        return {
            name: (
                value if name in required else self.sometimes(value, None, chance=0.04)
            )
            for name, value in row.items()
        }

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign increasing ids with gaps, then shuffle the rows."""
        ids = sorted(self.sample(range(1, 10 * len(rows)), len(rows)))
        return self.sample(
            [row | {id_column: row_id} for row, row_id in zip(rows, ids)], len(rows)
        )

    def stored(self, table: str, rows: list[dict]) -> list[dict]:
        spec = STORED_TABLES[table]
        rows_with_nulls = (self.with_nulls(row, spec.required) for row in rows)
        rows_by_key = {
            tuple(row[name] for name in spec.key): row for row in rows_with_nulls
        }
        return self.numbered("id", list(rows_by_key.values()))

    def start(self) -> datetime:
        hours = 24 * self.randrange(34) + self.sometimes(0, 4, 19, chance=0.4)
        jitter = self.sometimes(0, 1, -1, 30_000_000)
        return self.choice(SEASON_START_TIMES) + timedelta(
            hours=hours, microseconds=jitter
        )

    def game(self, number: int) -> dict:
        start = self.start()
        local = start - timedelta(hours=7)
        home_id = self.skewed([*TEAM_ABBRS, 7])
        away_id = self.skewed([2, *TEAM_ABBRS, 8])
        if self.random() < 0.05:
            home_id = self.randrange(20, 36)
            away_id = home_id + self.choice([0, 2])
        attendance = self.choice([90, 95, 100, 100, 101, 104, 110])
        return {
            "game_id": 2**40 + number,
            "game_dt": start,
            "short_name": self.sometimes("A @ B", *EDGE_CASE_TEXTS),
            "notes": self.choice(EDGE_CASE_TEXTS),
            "venue_id": self.skewed([1, 2, 3, 4, -1, 9]),
            "game_dt_local": self.sometimes(
                f"{local:%Y-%m-%dT%H:%M:%S}-07:00",
                f"{local:%Y-%m-%d}",
                "2021-3-9",
                *INVALID_DATES,
            ),
            "game_dt_dow": self.sometimes(f"{local:%A}", "monday", "Sat"),
            "attendance": self.sometimes(attendance, 0, 0, 0, -1, 3, 1000, chance=0.2),
            "neutral_site": self.random() < 0.2,
            "team_id": home_id,
            "team_abbr": self.sometimes(TEAM_ABBRS.get(home_id), "HAR ", "ml"),
            "score": self.randrange(4),
            "opponent_team_id": away_id,
            "opponent_team_abbr": TEAM_ABBRS.get(away_id),
            "opponent_score": self.randrange(4),
            "winner": self.random() < 0.5,
            "canceled": self.random() < 0.15,
        }

    def export(self) -> dict:
        game = self.game(self.skewed(range(1150, 1450)))
        delay = timedelta(hours=self.choice([-1, 12, 168, 168, 169]))
        return self.with_nulls(game) | {
            "landed_at": game["game_dt"].replace(microsecond=0) + delay
        }

    def team(self, number: int) -> dict:
        abbr = TEAM_ABBRS.get(number, "NEW")
        names = {
            "name": f"{abbr} Nine",
            "full_name": self.choice(EDGE_CASE_TEXTS),
            "location": "North",
        }
        return {"team_id": number, "abbr": abbr, "venue_id": number % 3 + 1, **names}

    def venue(self, number: int) -> dict:
        return {
            "venue_id": number,
            "name": VENUE_NAMES.get(number, "Spare Lot"),
            "capacity": 0 if number == 3 else self.choice([95, 100]),
            "indoor": self.random() < 0.5,
            "grass": self.choice([True, False, None]),
            "city": self.choice(["Port", None]),
            "state": self.choice(["North", "north", None]),
            "zipcode": "01234",
        }

    def promotion(self) -> dict:
        return {
            "venue_id": self.skewed([1, 2, 3, 9]),
            "team_abbr": self.skewed([*TEAM_ABBRS.values(), "XX"]),
            "game_date_local": date.fromordinal(self.start().toordinal() // 3 * 3),
            "event": self.choice(PROMOTION_TITLES),
            "short_desc": self.choice(
                [None, "", " ", "Caps", " CAPS", "Dogs", "\tDogs"]
            ),
        }

    def revenue(self) -> dict:
        amount = self.sometimes(self.randrange(900, 1100), 0, -5)
        return {"game_id": 2**40 + self.randrange(1600), "revenue": amount}

    def manual_venues(self) -> list[dict]:
        rows = [self.venue(number) for number in (*VENUE_NAMES, -1, -2, -3)]
        aliases = [
            self.venue(2) | {"name": "The Mill"},
            self.venue(-4) | {"name": "Mill Yield"},
        ]
        return [self.with_nulls(row) for row in rows + aliases]

    def timezones(self) -> list[dict]:
        invalid = [
            (venue_id, self.choice(INVALID_TIMEZONES))
            for venue_id in (1, 2, -2, -3, None)
        ]
        valid = [(venue_id, self.choice(VALID_TIMEZONES)) for venue_id in VENUE_NAMES]
        rows = [(-3, VALID_TIMEZONES[0]), *invalid, *valid]
        return [
            {"venue_id": venue_id, "timezone": timezone} for venue_id, timezone in rows
        ]

    def csv_file(self) -> dict:
        table, make_row = self.choice(
            [
                ("games", lambda: self.game(self.randrange(1180, 1260))),
                ("teams", lambda: self.team(self.randrange(12))),
                ("venues", lambda: self.venue(self.randrange(-6, 6))),
                ("promotions", self.promotion),
                ("game_revenue", self.revenue),
            ]
        )
        rows = [self.with_nulls(make_row()) for _ in range(self.randrange(20))]
        columns = list(STORED_TABLES[table].columns)
        header = self.sample(columns, len(columns) - self.sometimes(0, 1, chance=0.3))
        header += self.sometimes([], ["id"], header[:1], [""], chance=0.1)
        lines = [self.csv_line(header)]
        for row in rows:
            line = self.csv_line([self.csv_field(row.get(name)) for name in header])
            lines.append(
                self.sometimes(line, "", f"{line},", '""', f'"Big, ""B""" {line}')
            )
        newline = self.choice(["\n", "\r\n"])
        content = newline.join(lines) + self.choice(
            ["", newline, newline, ',"never closed\n']
        )
        return {
            "table_name": self.sometimes(table, "Games"),
            "content": self.sometimes(content, ""),
        }

    def csv_field(self, value: object) -> str:
        if isinstance(value, bool):
            value = self.choice([value, int(value)])
        elif isinstance(value, datetime):
            value = self.sometimes(self.choice(FEED_DATES), *INVALID_DATES)
        return self.sometimes(
            "" if value is None else str(value), "007", *INVALID_FIELDS, chance=0.02
        )

    @staticmethod
    def csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def with_holes(self, value):
        """Randomly drop a few keys, null a few values and empty a few lists in nested JSON."""
        if isinstance(value, dict):
            sampled_fields = {
                key: item for key, item in value.items() if self.random() > 0.006
            }
            value = {key: self.with_holes(item) for key, item in sampled_fields.items()}
        elif isinstance(value, list):
            value = self.sometimes(
                [self.with_holes(item) for item in value], [], chance=0.02
            )
        return self.sometimes(value, None, chance=0.006)

    def response(self, body: str) -> dict:
        malformed_bodies = [
            body[:-1],
            body[: len(body) // 2],
            f"{body} trailing",
            f"{body},{body}",
        ]
        return {
            "fetched_at": self.choice(FETCH_TIMES),
            "body": self.sometimes(
                body, *malformed_bodies, *UNPARSEABLE_BODIES, chance=0.2
            ),
        }

    def directory(self) -> dict:
        abbrs = self.choices([*TEAM_ABBRS.values(), "GONE", None], k=self.randrange(8))
        return self.response(make_directory_body(*abbrs)) | {
            "league_id": self.randrange(-1, 3)
        }

    def details(self) -> dict:
        team_id = self.choice(list(TEAM_ABBRS))
        venue_id = team_id % 3 + 1
        document = details(
            self.sometimes(team_id, str(team_id), "t1", 50),
            self.sometimes(TEAM_ABBRS[team_id], "MES"),
            self.sometimes(str(venue_id), venue_id, "1.0"),
            self.sometimes(VENUE_NAMES[venue_id], "Sponsor Park", chance=0.2),
            capacity=self.choice([0, 100, 100, 120]),
        )
        body = json.dumps(
            {"team": self.with_holes(document)}, indent=self.choice([None, 2])
        )
        return self.response(body) | {"abbr": TEAM_ABBRS[team_id]}

    def schedule(self) -> dict:
        team_id = self.skewed([*TEAM_ABBRS, 7])
        events = [self.event(team_id) for _ in range(self.sometimes(40, 0))]
        body = json.dumps(
            {"events": self.with_holes(events)}, ensure_ascii=self.random() < 0.5
        )
        return self.response(body) | {"abbr": TEAM_ABBRS.get(team_id, "ZZ")}

    def event(self, team_id: int) -> dict:
        number = self.randrange(1170, 1260)
        game_id = self.sometimes(2**40 + number, str(2**40 + number), "g1", chance=0.2)
        start = self.sometimes(
            FEED_DATES[number % len(FEED_DATES)], *FEED_DATES, *INVALID_DATES
        )
        num_competitions = self.sometimes(1, 0, 2, 3, chance=0.2)
        return event(
            game_id,
            start,
            *(self.competition(team_id) for _ in range(num_competitions)),
        )

    def competition(self, team_id: int) -> dict:
        sides = self.sample(["home", self.sometimes("away", "home", "Home")], 2)
        competitor_ids = self.sometimes(
            [team_id, 8], [team_id], [team_id, team_id], [8, 2], [team_id, 8, 2]
        )
        competitors = [
            make_competitor(
                self.sometimes(competitor_id, str(competitor_id), "x", chance=0.04),
                TEAM_ABBRS.get(competitor_id, "ZZ" if competitor_id == 7 else "VIS"),
                side,
                self.choice([0, 0.0, 0.9, 2, 2.5]),
            )
            for competitor_id, side in zip(competitor_ids, [*sides, "away"])
        ]
        name = self.choice([*VENUE_NAMES.values(), "The Mill"])
        return competition(
            self.sometimes(
                name, "Spare Lot", "Mill Yield", *MISSPELLED_VENUE_NAMES, chance=0.12
            ),
            self.choice([0, 100, 100, 100, 120]),
            *self.sample(competitors, len(competitors)),
            notes=self.choices(
                [*EDGE_CASE_TEXTS, None, "\xa0\u2003"], k=self.randrange(3)
            ),
        )
