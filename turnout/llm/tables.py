"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.inputs import get_parquet_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text documents, with the columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(get_parquet_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages, with the columns `page_id`, `url` and `html`."""
    return spark.read.parquet(get_parquet_path(data_dir, "pages"))
