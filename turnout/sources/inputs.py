"""Read job inputs from a data directory.

Each input in `INPUT_SCHEMAS` is a Parquet file or directory named `<name>.parquet`. Feeds and
manually maintained files may instead be raw files under `<name>`; see `turnout.sources.landing`.
Stored tables may instead come from a warehouse, so a warehouse is also a valid data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from turnout.schemas import FEEDS, INPUT_SCHEMAS, LOOKUP_FILES, STORED_TABLES
from turnout.sources import landing
from turnout.sources.files import Location
from turnout.sources.tables import Table

# Inputs with one whole document per row.
DOCUMENT_INPUTS = {*FEEDS, "csv_files"}


def get_parquet_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_stored_table(spark: SparkSession, warehouse_dir: str, name: str) -> Table:
    return Table(
        spark, f"{warehouse_dir}/tables/{name}", STORED_TABLES[name].stored_schema
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema, in whichever format is available."""
    path = get_parquet_path(data_dir, name)
    landing_dir = f"{data_dir}/{name}"
    if Location(spark, path).exists():
        df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
        return repartition_small_scan(df) if name in DOCUMENT_INPUTS else df
    if name in FEEDS:
        return landing.read_response_files(spark, landing_dir, FEEDS[name])
    if name in LOOKUP_FILES:
        return landing.read_lookup_files(spark, landing_dir, LOOKUP_FILES[name])
    if name == "csv_files":
        return landing.read_csv_inbox(spark, landing_dir)
    if (
        name in STORED_TABLES
        and (table := get_stored_table(spark, data_dir, name)).exists()
    ):
        return table.read()
    raise FileNotFoundError(f"{data_dir} has no {name}")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one Parquet input as a file stream, oldest files first."""
    # By default Spark silently ignores a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_parquet_path(data_dir, name)
    if Location(spark, path).is_file():
        # A file stream requires a directory or glob, so match a single file with a glob.
        path = get_parquet_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)


def repartition_small_scan(documents_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle; return others unchanged.

    Input splits are sized by compressed bytes, and documents compress roughly 40x.
    """
    num_cores = documents_df.sparkSession.sparkContext.defaultParallelism
    if documents_df.rdd.getNumPartitions() * 2 > num_cores:
        return documents_df
    return documents_df.repartition(num_cores, documents_df.columns[0])
