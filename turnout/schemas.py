"""Explicit schemas for the stored tables, manually maintained lookup files and JSON feeds.

Schemas are never inferred: inference costs a pass over the data and would read zip codes as numbers.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Definition of a flat table: its column types, unique key and required columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        """The DDL schema with a leading surrogate `id`, assigned in insertion order."""
        return f"id bigint, {to_ddl(self.columns)}"


TEAMS = TableSpec(
    "teams",
    {
        "team_id": "bigint",
        "name": "string",
        "abbr": "string",
        "full_name": "string",
        "location": "string",
        "venue_id": "bigint",
    },
    key=("team_id",),
    required=("team_id",),
)

VENUES = TableSpec(
    "venues",
    {
        "venue_id": "bigint",
        "name": "string",
        "capacity": "bigint",
        "indoor": "boolean",
        "grass": "boolean",
        "city": "string",
        "state": "string",
        "zipcode": "string",
    },
    key=("venue_id",),
    required=("venue_id",),
)

GAMES = TableSpec(
    "games",
    {
        "game_id": "bigint",
        "game_dt": "timestamp",
        "short_name": "string",
        "notes": "string",
        "venue_id": "bigint",
        "game_dt_local": "string",
        "game_dt_dow": "string",
        "attendance": "bigint",
        "neutral_site": "boolean",
        "team_id": "bigint",
        "team_abbr": "string",
        "score": "bigint",
        "opponent_team_id": "bigint",
        "opponent_team_abbr": "string",
        "opponent_score": "bigint",
        "winner": "boolean",
        "canceled": "boolean",
    },
    key=("game_id",),
    required=("game_id", "venue_id", "team_id"),
)

PROMOTIONS = TableSpec(
    "promotions",
    {
        "venue_id": "bigint",
        "team_abbr": "string",
        "game_date_local": "date",
        "event": "string",
        "short_desc": "string",
    },
    key=("team_abbr", "game_date_local", "event"),
    required=("venue_id",),
)

GAME_REVENUE = TableSpec(
    "game_revenue",
    {"game_id": "bigint", "revenue": "bigint"},
    key=("game_id",),
    required=("game_id",),
)

# Warehouse tables, in load order.
STORED_TABLES = {
    spec.name: spec for spec in (TEAMS, VENUES, GAMES, PROMOTIONS, GAME_REVENUE)
}

# Manually maintained lookups. They are build inputs and are not stored as warehouse tables.
LOOKUP_FILES = {
    spec.name: spec
    for spec in (
        TableSpec("manual_venues", VENUES.columns),
        TableSpec(
            "venue_timezones",
            {"venue_id": "bigint", "city": "string", "timezone": "string"},
        ),
    )
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    target_table: str
    target_column: str


# Not enforced on load: revenue, for example, may be entered before its game arrives.
FOREIGN_KEYS = (
    ForeignKey("teams", "venue_id", "venues", "venue_id"),
    ForeignKey("games", "venue_id", "venues", "venue_id"),
    ForeignKey("games", "team_id", "teams", "team_id"),
    ForeignKey("games", "opponent_team_id", "teams", "team_id"),
    ForeignKey("promotions", "venue_id", "venues", "venue_id"),
    ForeignKey("game_revenue", "game_id", "games", "game_id"),
)


@dataclass(frozen=True)
class Feed:
    """Definition of a JSON feed: its request key (`subject`) and the type of its top-level field.

    All leaf fields are declared as strings and cast individually. The feeds send numbers as
    integers, floats or strings, and one type mismatch must not invalidate the whole document.
    """

    name: str
    subject: str
    subject_type: str
    top_key: str
    top_type: str

    @property
    def response_schema(self) -> str:
        """The DDL schema of a raw response; `doc_id` gives the arrival order."""
        return f"doc_id bigint, {self.subject} {self.subject_type}, fetched_at timestamp, body string"


DIRECTORY_FEED = Feed(
    "team_directory",
    subject="league_id",
    subject_type="bigint",
    top_key="sports",
    top_type="""array<struct<leagues: array<struct<teams: array<struct<
        team: struct<abbreviation: string>>>>>>>""",
)

DETAILS_FEED = Feed(
    "team_details",
    subject="abbr",
    subject_type="string",
    top_key="team",
    top_type="""struct<
        id: string, name: string, abbreviation: string, displayName: string, location: string,
        franchise: struct<venue: struct<
            id: string, fullName: string, capacity: string, indoor: string, grass: string,
            address: struct<city: string, state: string, zipCode: string>>>>""",
)

SCHEDULE_FEED = Feed(
    "team_schedules",
    subject="abbr",
    subject_type="string",
    top_key="events",
    top_type="""array<struct<
        id: string, date: string, shortName: string,
        competitions: array<struct<
            attendance: string, neutralSite: string,
            venue: struct<fullName: string>,
            notes: array<struct<headline: string>>,
            competitors: array<struct<
                id: string, homeAway: string,
                team: struct<abbreviation: string>,
                score: struct<value: string>>>>>>>""",
)

FEEDS = {feed.name: feed for feed in (DIRECTORY_FEED, DETAILS_FEED, SCHEDULE_FEED)}

# Schemas of all inputs that a data directory can contain.
INPUT_SCHEMAS = {
    **{name: spec.stored_schema for name, spec in STORED_TABLES.items()},
    **{
        name: f"line_no bigint, {to_ddl(spec.columns)}"
        for name, spec in LOOKUP_FILES.items()
    },
    **{name: feed.response_schema for name, feed in FEEDS.items()},
    "incoming_games": f"row_no bigint, landed_at timestamp, {to_ddl(GAMES.columns)}",
    "csv_files": "file_id bigint, table_name string, content string",
}
