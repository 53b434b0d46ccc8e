"""Team and venue dimensions, built from the directory and detail feeds and the manual venue file.

Row order matters downstream: loads keep the first row per id and lookups keep the last per name.
Each row therefore carries a `position` sort key, and nothing is deduplicated here.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.parsing import parse_count, parse_flag, parse_integer
from turnout.operators.joins import join_null_safe
from turnout.schemas import DETAILS_FEED, DIRECTORY_FEED, TEAMS, VENUES
from turnout.sources.feeds import get_latest_documents

# Overrides for known detail feed errors, by venue id: venue 1 is outdoor regardless of the feed.
VENUE_CORRECTIONS = {1: {"indoor": False}}

TEAM_COLUMNS = ("team_id", "team_name", "abbr", "full_name", "location")
VENUE_COLUMNS = tuple(
    "venue_name" if name == "name" else name for name in VENUES.columns
)


def scan_team_directory(directory_df: DataFrame) -> DataFrame:
    """Explode parsed directory documents into one row per entry, with a zero-based `team_pos`.

    Only the first league of the first sport lists the league's own teams.
    """
    return directory_df.selectExpr(
        "*", "posexplode(get(get(sports, 0).leagues, 0).teams) AS (team_pos, entry)"
    ).selectExpr(
        "doc_id",
        "team_pos",
        "league_id",
        "fetched_at",
        "entry.team.abbreviation AS abbr",
    )


def get_listed_teams(directory_df: DataFrame) -> DataFrame:
    """Return the team entries from each league's latest parseable directory response."""
    entries_df = scan_team_directory(get_latest_documents(directory_df, DIRECTORY_FEED))
    return entries_df.select("league_id", "team_pos", "abbr")


def scan_team_details(directory_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Left join listed teams to their latest parseable detail document; `team` is null if none."""
    documents_df = get_latest_documents(details_df, DETAILS_FEED)
    return join_null_safe(
        get_listed_teams(directory_df), documents_df, ["abbr"], "left"
    )


def teams_without_details(listed_teams_df: DataFrame) -> DataFrame:
    """Return the rows from `scan_team_details` that have no detail document."""
    return listed_teams_df.where("team IS NULL").select("league_id", "team_pos", "abbr")


def extract_teams(documents_df: DataFrame) -> DataFrame:
    """Add team columns from each detail document; its abbreviation replaces the requested one."""
    return documents_df.withColumns(
        {
            "team_id": parse_integer(F.col("team.id")),
            "team_name": F.col("team.name"),
            "abbr": F.col("team.abbreviation"),
            "full_name": F.col("team.displayName"),
            "location": F.col("team.location"),
            "venue_id": parse_integer(_venue_field("id")),
        }
    )


def extract_venues(documents_df: DataFrame) -> DataFrame:
    """Add the team's home venue columns from each detail document."""
    return documents_df.withColumns(
        {
            "venue_id": parse_integer(_venue_field("id")),
            "venue_name": _venue_field("fullName"),
            "capacity": parse_count(_venue_field("capacity")),
            "indoor": parse_flag(_venue_field("indoor")),
            "grass": parse_flag(_venue_field("grass")),
            "city": _venue_field("address.city"),
            "state": _venue_field("address.state"),
            "zipcode": _venue_field("address.zipCode"),
        }
    )


def apply_corrections(
    df: DataFrame, key_column: str, corrections: Mapping[Any, Mapping[str, Any]]
) -> DataFrame:
    """Override known errors. `corrections` maps a `key_column` value to corrected column values."""
    for key_value, values in corrections.items():
        is_match = F.col(key_column) == key_value
        df = df.withColumns(
            {
                name: F.when(is_match, value).otherwise(F.col(name))
                for name, value in values.items()
            }
        )
    return df


def union_venues(feed_df: DataFrame, manual_venues_df: DataFrame) -> DataFrame:
    """Union feed rows and manual venues, adding `source` and a `position` with feed rows first."""
    tagged_feed_df = feed_df.selectExpr(
        "*",
        "'feed' AS source",
        "struct(0 AS part, league_id AS list, team_pos AS place) AS position",
    )
    tagged_manual_df = manual_venues_df.withColumnRenamed(
        "name", "venue_name"
    ).selectExpr(
        "*",
        "'manual' AS source",
        "struct(1 AS part, line_no AS list, 0 AS place) AS position",
    )
    return tagged_feed_df.unionByName(tagged_manual_df, allowMissingColumns=True)


def build_dimension_rows(
    listed_teams_df: DataFrame, manual_venues_df: DataFrame
) -> DataFrame:
    """Build one row per listed team with its venue, plus one per manual venue with a null team."""
    teams_df = extract_venues(extract_teams(listed_teams_df.where("team IS NOT NULL")))
    corrected_df = apply_corrections(teams_df, "venue_id", VENUE_CORRECTIONS)
    return union_venues(corrected_df, manual_venues_df).select(
        "position", "source", *TEAM_COLUMNS, *VENUE_COLUMNS
    )


def select_team_columns(dimensions_df: DataFrame) -> DataFrame:
    """Project the feed's dimension rows to the teams table schema, plus `position`."""
    teams_df = dimensions_df.where("source = 'feed'").withColumnRenamed(
        "team_name", "name"
    )
    return teams_df.select("position", *TEAMS.columns)


def select_venue_columns(dimensions_df: DataFrame) -> DataFrame:
    """Project the dimension rows to the venues table schema, plus `position`."""
    return dimensions_df.withColumnRenamed("venue_name", "name").select(
        "position", *VENUES.columns
    )


def get_tracked_teams(dimensions_df: DataFrame) -> DataFrame:
    """Return the distinct abbreviations to read schedules for, each with its first `position`."""
    return (
        dimensions_df.dropna(subset="abbr")
        .groupBy("abbr")
        .agg(F.min("position").alias("position"))
    )


def _venue_field(path: str) -> Column:
    return F.col(f"team.franchise.venue.{path}")
