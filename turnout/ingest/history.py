"""Venue name and capacity history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import differs
from turnout.functions.games import seat_fill_rate
from turnout.ingest.dimensions import extract_venues
from turnout.operators.asof import asof_join
from turnout.operators.dedup import dedup_last
from turnout.operators.ordered import add_previous_non_null, add_running_sums
from turnout.schemas import DETAILS_FEED
from turnout.sources.feeds import parse_valid_documents

ATTENDANCE_COLUMNS = ("game_id", "game_dt", "venue_id", "attendance")
MIN_TIMESTAMP_SQL = "timestamp '-0001-01-01 00:00:00Z'"


def extract_venue_versions(details_df: DataFrame) -> DataFrame:
    """Return a version row for each fetch in which a venue has a new name or capacity.

    Teams that share a venue contribute to the same history. Ties on fetch time go to the document
    that landed last. Reverting to earlier values creates a new version.
    """
    observations_df = (
        extract_venues(parse_valid_documents(details_df, DETAILS_FEED))
        .dropna(subset="venue_id")
        .selectExpr(
            "venue_id", "fetched_at", "doc_id", "struct(venue_name, capacity) AS state"
        )
    )
    deduped_df = dedup_last(observations_df, ["venue_id", "fetched_at"], ["doc_id"])
    lagged_df = add_previous_non_null(
        deduped_df, ["venue_id"], ["fetched_at"], F.col("state"), "previous"
    )
    changes_df = lagged_df.where(differs("state", "previous")).drop(
        "doc_id", "previous"
    )
    return add_running_sums(
        changes_df, ["venue_id"], ["fetched_at"], version_no=F.lit(1)
    ).selectExpr(
        "venue_id",
        "int(version_no) AS version_no",
        "state.*",
        "fetched_at AS valid_from",
    )


def venue_history(details_df: DataFrame) -> DataFrame:
    """Return venue versions, each valid until the next begins; the latest has a null `valid_to`."""
    versions_df = extract_venue_versions(details_df)
    valid_to_df = versions_df.selectExpr(
        "venue_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions_df.join(valid_to_df, ["venue_id", "version_no"], "left")


def fill_at_game_time(games_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Compute each game's seat fill rate using the venue's capacity as of game time.

    Games that predate a venue's first version use that version. Venues missing from the feeds,
    such as neutral sites, have a null capacity.
    """
    attendance_df = games_df.select(*ATTENDANCE_COLUMNS).distinct()
    capacities_df = versions_df.selectExpr(
        "venue_id",
        f"if(version_no = 1, {MIN_TIMESTAMP_SQL}, valid_from) AS applies_from",
        "version_no",
        "capacity",
    )
    return (
        asof_join(attendance_df, capacities_df, ["venue_id"], "game_dt", "applies_from")
        .drop("applies_from")
        .withColumn("attendance_ratio", seat_fill_rate("attendance"))
    )
