"""Base classes and helpers for streaming jobs.

Late rows are never dropped, so no job uses a watermark. Spark replays an interrupted micro-batch on
restart, and two rules make that safe: every write is either idempotent or tagged with its step (the
1-based micro-batch number), and the table a step reads its prior state from is written last.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.errors import FaultyInput
from turnout.schemas import GAMES
from turnout.session import stream_settings
from turnout.sources.files import Location
from turnout.sources.inputs import stream_input
from turnout.sources.scratch import short_lived_stages, stage, stage_with_metrics
from turnout.sources.tables import KeyedTable, Table
from turnout.sources.versions import VersionedDirectory
from turnout.warehouse.appends import drop_null_keys
from turnout.warehouse.store import Warehouse


class StreamJob(ABC):
    """Streams one input from a data directory into a warehouse.

    Files must arrive in the sequence given by the `order` column, or be processed in the same
    micro-batch. An out-of-order micro-batch fails the job with `FaultyInput` before any
    output is written; set `order` to None to disable the check. The checkpoint is stored alongside
    the job's tables, and neither is valid without the other. Lookup tables are read as of job
    creation.
    """

    name: str
    source: str
    order: str | None = "row_no"
    output_mode = "append"
    # Each step adds a small version to the job's tables. Periodic compaction keeps reads fast.
    steps_per_compaction = 100

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self._compactions: list[Callable[[], None]] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch before it is staged and passed to `handle`."""
        return batch_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, step: int) -> None:
        """Apply one micro-batch to the job's tables. Steps start at 1 and may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        stream_df = stream_input(
            self.spark, self.data_dir, self.source, files_per_batch
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.warehouse.stream_path(self.name, "checkpoint"),
            )
            .trigger(**trigger)
            .foreachBatch(self._run_step)
        )
        with stream_settings(self.spark):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str) -> Table:
        """Declare an append-only table owned by this job and register it for compaction."""
        table = Table(self.spark, self.warehouse.stream_path(self.name, name), schema)
        self._compactions.append(table.versions.merge_appends)
        return table

    def keyed_table(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        """Declare an upsert table owned by this job and register it for compaction."""
        table = KeyedTable(
            self.spark, self.warehouse.stream_path(self.name, name), schema, key_cols
        )
        self._compactions.append(table.compact)
        return table

    def appends_to(self, *directories: VersionedDirectory) -> None:
        """Register the warehouse and quarantine tables this job appends to for compaction."""
        self._compactions += [directory.merge_appends for directory in directories]

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        with short_lived_stages():
            self.handle(self._admit(self.condense(batch_df), step), step)
        if step % self.steps_per_compaction == 0:
            for compact in self._compactions:
                compact()

    def _admit(self, batch_df: DataFrame, step: int) -> DataFrame:
        # Staging materializes the micro-batch once, gives it size statistics, and moves it to the
        # caller's session. The stream's session has no AQE and therefore no skew handling.
        if not self.order:
            return stage(batch_df, reader=self.spark)
        bounds = {"lowest": F.min(self.order), "highest": F.max(self.order)}
        batch_df, bounds = stage_with_metrics(batch_df, self.spark, **bounds)
        high_water_marks = [
            int(path.rpartition("/")[2])
            for path in self._progress(step - 1, "*").matches()
        ]
        if bounds["lowest"] is not None:
            if high_water_marks and bounds["lowest"] < max(high_water_marks):
                raise FaultyInput(
                    f"{self.source} landed out of order: {self.order} {bounds['lowest']} came after "
                    f"{max(high_water_marks)}. Start the stream afresh, or let it take rows in any order."
                )
            high_water_marks.append(bounds["highest"])
        if (
            high_water_marks
            and not (marker := self._progress(step, max(high_water_marks))).exists()
        ):
            marker.write_text("")
        return batch_df

    def _progress(self, step: int, high_water_mark: int | str) -> Location:
        """Return the empty marker file whose name records the highest `order` value as of a step."""
        checkpoint_dir = self.warehouse.stream_path(self.name, "checkpoint")
        return Location(
            self.spark, f"{checkpoint_dir}/reached/{step}/{high_water_mark}"
        )


class NewGamesJob(StreamJob):
    """Processes each exported game once, using its first row with non-null required columns."""

    source = "incoming_games"
    output_mode = "update"
    # Columns the job needs besides `game_id`. Other game columns stay out of the state store.
    columns: tuple[str, ...]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # `dropDuplicates` keeps an arbitrary row within a micro-batch. An aggregation keeps the
        # first, but re-emits a game whenever it is re-sent. `current_timestamp` is constant within
        # a micro-batch, so a game is new exactly when all its rows share one `batch_time`. A known
        # game passes only if this micro-batch has an earlier row for it, so the order check sees it.
        return (
            drop_null_keys(stream_df, GAMES)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("game_id")
            .agg(
                F.min_by(F.struct("row_no", *self.columns), "row_no").alias("first"),
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
                F.expr("min_by(batch_time, row_no) = max(batch_time) AS first_is_new"),
            )
            .where("first_is_new")
            .select("game_id", "first.*", "is_new")
        )

    def _admit(self, batch_df: DataFrame, step: int) -> DataFrame:
        return super()._admit(batch_df, step).where("is_new").drop("is_new", "row_no")


def id_range_predicate(games: DataFrame) -> Column:
    """Return a min/max `game_id` predicate covering `games`, to enable file skipping in scans."""
    return F.col("game_id").between(
        *games.agg(F.min("game_id"), F.max("game_id")).first()
    )
