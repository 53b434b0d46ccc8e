"""Insert-only loads into keyed tables: keep the first row per key and never update stored rows."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.concurrency import run_concurrently
from turnout.errors import raise_on_violations
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.operators.ordered import assign_row_ids
from turnout.schemas import GAMES, STORED_TABLES, TableSpec
from turnout.sources.csv_files import (
    RECORD_ORDER,
    validate_records,
    load_typed_table,
    rejected_records,
)
from turnout.sources.scratch import short_lived_stages, stage
from turnout.sources.tables import Table
from turnout.sources.versions import APPEND, REPLACE, Version
from turnout.warehouse.store import Warehouse


class Batch(NamedTuple):
    """Rows to load into a table. `order` is a unique sort key used to pick the first row per key.

    Columns outside the table's schema are stored as lineage metadata. `rows` is evaluated more than
    once, so expensive upstream transformations should be staged.
    """

    spec: TableSpec
    rows: DataFrame
    order: Sequence[str]


def build_csv_batches(
    warehouse: Warehouse,
    files: DataFrame,
    table_names: Iterable[str],
    *,
    strict: bool = False,
) -> list[Batch]:
    """Parse CSV files once, quarantine invalid records, and return one batch per table.

    With `strict`, a malformed record fails the job instead. A record that only lacks a required
    column never fails the job; it is skipped like a duplicate key.
    """
    # Partition by destination so each table load and the quarantine scan only their own records.
    destination = F.expr("if(reason IS NULL, table_name, 'quarantine')")
    # Keep the raw fields and file header only for rejected records, which need them for repair.
    raw_columns = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("header", "fields")
    }
    routed = validate_records(files).withColumns(
        {**raw_columns, "goes_to": destination}
    )
    staged = stage(routed, ["goes_to"])
    rejected = rejected_records(staged.where("goes_to = 'quarantine'")).drop("goes_to")
    if strict:
        malformed = rejected.where("reason != 'missing_key'").drop("header")
        raise_on_violations(malformed, "CSV records are malformed")
    warehouse.quarantine("rejected_records", rejected)
    return [
        Batch(
            spec,
            load_typed_table(staged.where(f"goes_to = '{spec.name}'"), spec),
            RECORD_ORDER,
        )
        for spec in (STORED_TABLES[name] for name in table_names)
    ]


def drop_null_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a null in any of the table's required columns."""
    return df.dropna(subset=list(spec.required))


def null_key_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that `drop_null_keys` drops."""
    return df.where(" OR ".join(f"{name} IS NULL" for name in spec.required))


def highest_id(stored: DataFrame) -> int:
    """Return the maximum `id`, after which new rows are numbered, or 0 for an empty table."""
    return stored.agg(F.max("id")).first()[0] or 0


def new_rows(batch: Batch, table: Table | None = None) -> DataFrame:
    """Return the first row for each key not already in `table`, with the next sequential IDs."""
    valid_rows = drop_null_keys(batch.rows, batch.spec)
    key_cols = batch.spec.key
    max_id = 0
    deduped = dedup_first(valid_rows, key_cols, batch.order)
    if table:
        # Semi-join the table against the batch's keys, not the reverse: a small key set can then
        # be broadcast, so the much larger table is scanned without a shuffle.
        existing_keys = join_null_safe(
            table.read().select(*key_cols),
            valid_rows.select(*key_cols).distinct(),
            key_cols,
            "left_semi",
        )
        if set(key_cols) <= set(batch.spec.required):
            # No null or skewed keys remain, so a plain join can reuse the existing partitioning.
            deduped = deduped.join(existing_keys, list(key_cols), "left_anti").select(
                *valid_rows.columns
            )
        else:
            deduped = join_null_safe(deduped, existing_keys, key_cols, "left_anti")
        # IDs increase monotonically and appends are never empty, so the last write has the max ID.
        max_id = highest_id(table.read_last_write())
    return assign_row_ids(deduped, batch.order, max_id)


@short_lived_stages()
def load_batches(
    warehouse: Warehouse, batches: Sequence[Batch], *, reload: bool = False
) -> None:
    """Append each batch's new rows to its table, or replace the table if `reload` is set.

    Tables are written concurrently and then committed in order. Each commit is atomic, and
    rerunning an interrupted load completes it with the same IDs. Rerunning a completed append
    writes nothing. The session's views are refreshed to include the new rows.
    """
    tables = [warehouse.table(batch.spec.name) for batch in batches]
    jobs = (
        partial(_prepare_append, table, batch, reload)
        for table, batch in zip(tables, batches)
    )
    for table, version in zip(tables, run_concurrently(warehouse.spark, *jobs)):
        if version:
            table.versions.commit(version)
    warehouse.register_views()


def append_new_rows(warehouse: Warehouse, batch: Batch) -> None:
    """Append a single batch's new rows to its table."""
    load_batches(warehouse, [batch])


def append_new_games(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Append the exported games that are not already in the table, in arrival order."""
    append_new_rows(warehouse, Batch(GAMES, incoming, ["row_no"]))


def _prepare_append(table: Table, batch: Batch, reload: bool) -> Version | None:
    if reload or not table.exists():
        return table.versions.prepare(REPLACE, new_rows(batch).write.parquet)
    inserts = new_rows(batch, table)
    return (
        None
        if inserts.isEmpty()
        else table.versions.prepare(APPEND, inserts.write.parquet)
    )
