"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is the expected number of copies of each document needed to reach the
source's target weight. Each document's copy count is drawn from a Poisson distribution with that
mean, so one step both downsamples large sources and upsamples small ones. Sampling is deterministic
given the document and the seed: task retries and runs on other clusters produce an identical mix.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import (
    index_range,
    empty_if_null,
    pack_row,
    deterministic_uniform,
    unpack_row,
)
from turnout.llm.repeats import add_duplicate_index
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the text size in `bytes`, `target_weight` and sampling `rate` of each `source`.

    The target size of the mix is `epochs` times the corpus size in bytes. Weights are normalized to
    sum to 1 over non-empty sources; a source missing from `weights` gets 0. If `weights` is omitted,
    each source is weighted by bytes ** (1 / `temperature`), which flattens the distribution. Null is
    treated as a regular source.
    """
    if min([epochs, *(weights or {}).values()]) < 0 or temperature <= 0:
        raise ValueError(
            "Weights and epochs cannot be negative, and temperature must be positive."
        )
    doc_sizes = documents.select(source, F.octet_length(empty_if_null(text))).toDF(
        "source", "bytes"
    )
    size = F.col("bytes")
    raw_weight = (
        size ** (1 / temperature)
        if weights is None
        else _lookup_source_weight(weights, F.col("source"))
    )
    source_stats = stage(
        doc_sizes.groupBy("source")
        .agg(F.sum(size).alias("bytes"))
        .withColumn("wish", F.when(size > 0, raw_weight).otherwise(0.0))
    )
    total_bytes, total_weight = source_stats.agg(F.sum(size), F.sum("wish")).first()
    weight = F.col("wish") / (total_weight or 1)
    rate = F.zeroifnull(F.try_divide(weight * epochs * (total_bytes or 0), size))
    return source_stats.select(
        "source", size, weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one row per sampled copy of each document, in a globally random order.

    Adds a zero-based `copy` index and the `shuffle_key` that the rows are sorted by, overwriting
    existing columns with those names. Sources missing from `rates` are dropped. Duplicate rows are
    sampled independently, and null keys and texts are treated as regular values. Empty input gives
    empty output. Each text goes through a single shuffle, unless its row is a duplicate or there
    are too many sources or duplicate rows for Spark to broadcast.
    """
    identity_hash = F.xxhash64(F.lit(seed), key, text)
    packed = add_duplicate_index(
        pack_row(
            documents, source=F.col(source), key=F.col(key), identity=identity_hash
        )
    ).withColumn("identity", F.expr("identity ^ repeat"))
    num_copies = poisson_quantile(
        deterministic_uniform(F.col("identity")), F.col("rate")
    )
    replicated = (
        join_null_safe(packed, rates.select("source", "rate"), ["source"])
        .select("row", "identity", F.explode(index_range(num_copies)).alias("copy"))
        .withColumn("shuffle_key", F.xxhash64("identity", "copy"))
    )
    mixed = unpack_row(replicated, copy=F.col("copy"), shuffle_key=F.col("shuffle_key"))
    return mixed.orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    Terms are computed in log space because exp(-mean) underflows to 0 for means of 746 or more.
    """

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cdf.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.ln(mean / count)
        next_state = make_state(log_term, acc["total"] + F.exp(log_term), count)
        return F.when(acc["total"] < probability, next_state).otherwise(acc)

    # The tail probability beyond this count is too small for double precision to resolve.
    max_count = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    initial_state = make_state(-mean, F.exp(-mean), F.lit(0))
    return F.aggregate(F.sequence(F.lit(1), max_count), initial_state, add_term)[
        "count"
    ]


def _lookup_source_weight(
    weights: Mapping[str | None, float], source: Column
) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    null_source_weight = float(weights.get(None, 0))
    return F.when(source.isNull(), null_source_weight).otherwise(
        F.zeroifnull(weight_map[source])
    )
