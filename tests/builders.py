"""Builders for small test inputs. All teams, venues and documents in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from turnout.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp without an offset as a UTC datetime."""
    return datetime.fromisoformat(f"{timestamp}+00:00")


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table for a DDL schema or input table name. Missing dict keys become null."""
    columns = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def write_inputs(data_dir: Path, **inputs: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, inputs.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def game(game_id: int, start: str | None, attendance: int | None, **overrides) -> dict:
    """Build a `games` row. By default, team 1 beats team 2 at venue 1 and local time is UTC."""
    game_dt = start and at(start)
    return {
        "id": game_id,
        "game_id": game_id,
        "game_dt": game_dt,
        "game_dt_local": game_dt and game_dt.isoformat(),
        "game_dt_dow": game_dt and f"{game_dt:%A}",
        "attendance": attendance,
        **{"venue_id": 1, "neutral_site": False, "winner": True, "canceled": False},
        **{"team_id": 1, "team_abbr": "HAR", "score": 2},
        **{"opponent_team_id": 2, "opponent_team_abbr": "ML", "opponent_score": 1},
        **overrides,
    }


def promotion(
    day: str | None, title: str | None, label: str | None = None, **overrides
) -> dict:
    """Build a `promotions` row, by default for team 1 at venue 1."""
    base = {
        "venue_id": 1,
        "team_abbr": "HAR",
        "game_date_local": day and date.fromisoformat(day),
    }
    return {**base, "event": title, "short_desc": label, **overrides}


def make_directory_body(*abbrs: str | None) -> str:
    teams = [{"team": {"abbreviation": abbr}} for abbr in abbrs]
    former_teams = [{"team": {"abbreviation": "OLD"}}]
    return json.dumps(
        {"sports": [{"leagues": [{"teams": teams}, {"teams": former_teams}]}]}
    )


def details(
    team_id: int | str, abbr: str, venue_id: int | str, venue_name: str, **overrides
) -> dict:
    address = {
        "city": f"{abbr} City",
        "state": "North",
        "zipCode": overrides.pop("zipCode", None),
    }
    defaults = {"capacity": 100, "indoor": True, "grass": True, "address": address}
    return {
        "id": team_id,
        "name": f"{abbr} Nine",
        "abbreviation": abbr,
        "displayName": f"{abbr} City Nine",
        "location": f"{abbr} City",
        "franchise": {
            "venue": {"id": venue_id, "fullName": venue_name, **defaults, **overrides}
        },
    }


def make_competitor(
    team_id: int | str, abbr: str, side: str, score: float | None
) -> dict:
    competitor = {"id": team_id, "homeAway": side, "team": {"abbreviation": abbr}}
    return competitor if score is None else competitor | {"score": {"value": score}}


def competition(
    venue_name: str,
    attendance: int | None,
    *competitors: dict,
    notes: Iterable[str | None] = (),
) -> dict:
    return {
        "attendance": attendance,
        "neutralSite": False,
        "venue": {"fullName": venue_name},
        "notes": [{"headline": headline} for headline in notes],
        "competitors": list(competitors),
    }


def event(game_id: int | str, date: str, *competitions: dict) -> dict:
    return {
        "id": game_id,
        "date": date,
        "shortName": "A @ B",
        "competitions": list(competitions),
    }
