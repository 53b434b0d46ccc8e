"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate an expression referenced in a lambda for each array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including `count`."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def map_sliding_windows(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine(*window)` to each full sliding window of `width` words, in order."""
    # `slice` would copy the whole array for each window.
    return let(
        words,
        lambda word_array: F.transform(
            index_range(F.size(word_array) - width + 1),
            lambda start: combine(
                *(word_array[start + offset] for offset in range(width))
            ),
        ),
    )


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, nesting the input columns in a `row` struct to avoid name conflicts."""
    aliased = (value.alias(name) for name, value in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_row(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct. Each result replaces the column of the same name or is appended."""
    input_columns = {
        name: F.col("row")[name] for name in packed.schema["row"].dataType.names
    }
    columns = {
        name.lower(): value.alias(name)
        for name, value in (input_columns | result_columns).items()
    }
    return packed.select(*columns.values())


def content_hash(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(empty_if_null(text), 256), 1, 32))


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal of one or more integers. `lit` would make one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
