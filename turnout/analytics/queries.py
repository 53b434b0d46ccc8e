"""Analytics query entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.analytics import promotions, scheduling, sketches, teams, trends, venues
from turnout.sources.inputs import read_input, read_inputs
from turnout.sources.scratch import create_scratch_dir


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily attendance time series across all venues."""
    return trends.daily_attendance(read_input(spark, data_dir, "games"))


def cumulative_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's cumulative home attendance with the previous season."""
    return trends.cumulative_attendance(read_input(spark, data_dir, "games"))


def season_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home attendance, rank and year-over-year change per team and season."""
    return trends.season_attendance(*read_inputs(spark, data_dir, "games", "teams"))


def rolling_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's attendance with its venue's trailing 30-day statistics."""
    return trends.rolling_attendance(read_input(spark, data_dir, "games"))


def sellout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more sold-out home games."""
    return trends.sellout_streaks(*read_inputs(spark, data_dir, "games", "venues"))


def weekday_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's average attendance by local weekday."""
    return venues.weekday_attendance(read_input(spark, data_dir, "games"))


def attendance_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attendance per season by venue, city, state and overall."""
    return venues.attendance_by_place(*read_inputs(spark, data_dir, "games", "venues"))


def fill_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate by roof, surface, site and time of day."""
    return venues.fill_by_conditions(*read_inputs(spark, data_dir, "games", "venues"))


def top_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three games by attendance per venue and season."""
    return venues.top_crowds(*read_inputs(spark, data_dir, "games", "promotions"))


def attendance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance outliers that are likely reporting errors."""
    return venues.attendance_outliers(read_input(spark, data_dir, "games"))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record with its average home and road attendance."""
    return teams.team_records(read_input(spark, data_dir, "games"))


def season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported revenue per team and season."""
    return teams.season_revenue(*read_inputs(spark, data_dir, "games", "game_revenue"))


def visitor_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visiting team's attendance lift relative to other visitors."""
    return teams.visitor_draw(read_input(spark, data_dir, "games"))


def attendance_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average fill rate by the home team's wins in its previous ten games."""
    return teams.attendance_by_form(*read_inputs(spark, data_dir, "games", "venues"))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance lift for each promotion label."""
    return promotions.promotion_lift(
        *read_inputs(spark, data_dir, "promotions", "games")
    )


def promotion_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of promotion labels that co-occur for the same team and date."""
    return promotions.promotion_bundles(read_input(spark, data_dir, "promotions"))


def link_doubleheaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the two games of each doubleheader."""
    return scheduling.link_doubleheaders(read_input(spark, data_dir, "games"))


def makeup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each canceled game to its likely makeup game."""
    return scheduling.makeup_games(read_input(spark, data_dir, "games"))


def displaced_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize home games played away from the team's home venue."""
    return scheduling.displaced_games(
        *read_inputs(spark, data_dir, "games", "teams", "venues")
    )


def schedule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the matchup graph."""
    return scheduling.schedule_groups(*read_inputs(spark, data_dir, "games", "teams"))


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fill rate quantiles."""
    return sketches.approx_fill_quantiles(
        *read_inputs(spark, data_dir, "games", "venues")
    )


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct venue and matchup counts."""
    games = read_input(spark, data_dir, "games")
    summaries = sketches.write_monthly_summaries(games, create_scratch_dir(spark))
    return sketches.approx_distinct_matchups(summaries.read())


def approx_frequent_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent promotion titles with estimated counts."""
    return sketches.approx_frequent_promotions(
        read_input(spark, data_dir, "promotions")
    )
