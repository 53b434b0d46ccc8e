"""Streaming jobs that emit per-game results and alerts as games arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.dedup import dedup_last
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import add_previous_non_null, add_running_sums
from turnout.reports.games import join_promotions
from turnout.schemas import GAMES
from turnout.sources.scratch import stage
from turnout.streaming.job import NewGamesJob, StreamJob, id_range_predicate
from turnout.warehouse.appends import drop_null_keys
from turnout.warehouse.store import Warehouse


class PromotionResults(NewGamesJob):
    """Reports the attendance and result of each promotion's games."""

    name = "promotion_results"
    columns = (
        "team_abbr",
        "game_dt_local",
        "attendance",
        "winner",
        "score",
        "opponent_score",
    )

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        self.promotions = warehouse.table("promotions").read()
        self.venues = warehouse.table("venues").read()
        schema = (
            "promotion_id bigint, game_id bigint, event string, attendance bigint, "
            "attendance_pct double, winner boolean, run_diff bigint"
        )
        self.results = self.table("results", schema)

    def handle(self, batch_df: DataFrame, step: int) -> None:
        results = join_promotions(self.promotions, batch_df, self.venues).selectExpr(
            "id AS promotion_id",
            "game_id",
            "event",
            "attendance",
            "attendance_pct",
            "winner",
            "run_diff",
        )
        self.results.append(results, f"step{step}")

    def result(self) -> DataFrame:
        return self.results.read()


class AttendanceRevisions(StreamJob):
    """Emits an alert for each exported row that changes its game's last known attendance."""

    name = "attendance_revisions"
    source = "incoming_games"

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, data_dir)
        self.stored = warehouse.table("games").read().select("game_id", "attendance")
        self.figures = self.keyed_table(
            "figures", "game_id bigint, attendance bigint, alerts bigint", "game_id"
        )
        schema = (
            "row_no bigint, game_id bigint, landed_at timestamp, "
            "old_attendance bigint, new_attendance bigint, revision_no int"
        )
        self.alerts = self.table("alerts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_keys(stream_df, GAMES).select(
            "row_no", "game_id", "landed_at", "attendance"
        )

    def handle(self, batch_df: DataFrame, step: int) -> None:
        latest_rows = stage(
            dedup_last(batch_df, ["game_id"], ["row_no"]).select(
                "game_id", "attendance"
            )
        )
        prior_state = stage(self._last_known(latest_rows))
        alerts = self.alerts.append(
            _detect_revisions(batch_df, prior_state), f"step{step}"
        )
        alert_counts = prior_state.select("game_id", "alerts").union(
            alerts.select("game_id", "revision_no")
        )
        alert_totals = alert_counts.groupBy("game_id").agg(
            F.max("alerts").alias("alerts")
        )
        self.figures.upsert(latest_rows.join(alert_totals, "game_id", "left"), step)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _last_known(self, games: DataFrame) -> DataFrame:
        """Return each game's last exported attendance and alert count.

        Games with no previous export fall back to their attendance in the games table.
        """
        game_ids = games.select("game_id")
        id_filter = id_range_predicate(games)
        exported = self.figures.read(only=game_ids, within=id_filter)
        stored = self.stored.where(id_filter).join(game_ids, "game_id", "left_semi")
        return exported.unionByName(
            stored.join(exported, "game_id", "left_anti"), allowMissingColumns=True
        )


def _detect_revisions(batch_df: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return the rows that change a game's attendance, with per-game revision numbers.

    Prior state rows have a null `row_no`, so they sort first and serve as the baseline.
    """
    history = batch_df.unionByName(prior_state.drop("alerts"), allowMissingColumns=True)
    changes = add_previous_non_null(
        history, ["game_id"], ["row_no"], F.struct("attendance"), "old"
    ).where("old IS NOT NULL AND NOT old.attendance <=> attendance")
    numbered_changes = add_running_sums(
        changes, ["game_id"], ["row_no"], in_batch=F.lit(1)
    )
    return join_null_safe(
        numbered_changes, prior_state.drop("attendance"), ["game_id"], "left"
    ).selectExpr(
        "row_no",
        "game_id",
        "landed_at",
        "old.attendance AS old_attendance",
        "attendance AS new_attendance",
        "int(zeroifnull(alerts) + in_batch) AS revision_no",
    )
