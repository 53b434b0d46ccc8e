"""Parsing landed JSON responses.

A response is *readable* if its entire body is valid JSON matching the declared schema and its
top-level key is present and not null. Error pages, error objects and truncated downloads are not.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once
from turnout.operators.dedup import dedup_last
from turnout.operators.joins import join_null_safe
from turnout.schemas import Feed
from turnout.sources.scratch import stage, stage_with_metrics

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
FETCH_ORDER = ("fetched_at", "doc_id")


class Reading(NamedTuple):
    """Parsed `documents`, with the top-level key replacing the body, and `unreadable` responses."""

    documents: DataFrame
    unreadable: DataFrame

    @classmethod
    def of(cls, outcomes: DataFrame, feed: Feed) -> "Reading":
        """Split the result of `parse_outcomes`, which should be staged if both outputs are used."""
        is_readable = F.isnotnull(feed.top_key)
        return cls(
            outcomes.where(is_readable).drop("body"),
            outcomes.where(~is_readable).drop(feed.top_key),
        )


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add the value of the feed's top-level key as a column, null where the body is unreadable."""
    # Spark stops at the end of the first JSON value. Inside an envelope, trailing text is an error.
    # The body's own hash is used as a sentinel on both sides, so the body cannot forge either one.
    body_hash = F.xxhash64("body")
    prefix, suffix = (
        F.format_string(fmt, body_hash)
        for fmt in ('{"parts":[{"seal":%s},', ',{"seal":%s}]}')
    )
    wrapped_body = F.concat(prefix, "body", suffix)
    schema = f"parts array<struct<seal: bigint, {feed.top_key}: {feed.top_type}>>, corrupt string"
    parsed = responses.withColumn(
        "_parsed", evaluate_once(F.from_json(wrapped_body, schema, STRICT_JSON_OPTIONS))
    )
    header, document, footer = (F.get("_parsed.parts", index) for index in range(3))
    is_well_formed = F.expr("_parsed.corrupt IS NULL AND array_size(_parsed.parts) = 3")
    hashes_match = (header["seal"] == body_hash) & (footer["seal"] == body_hash)
    content = F.when(is_well_formed & hashes_match, document[feed.top_key])
    return parsed.withColumn(feed.top_key, content).drop("_parsed")


def parse_outcomes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return each response with its parsed top-level key or, if it is unreadable, its raw body."""
    body = F.when(F.isnull(feed.top_key), F.col("body"))
    return parse_responses(responses, feed).withColumn("body", body)


def parse_valid_documents(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the readable responses, with the parsed top-level key replacing the body."""
    return (
        parse_responses(responses, feed).where(F.isnotnull(feed.top_key)).drop("body")
    )


def get_latest_documents(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest readable document per league or team, parsing every fetch in one pass.

    A failed fetch never masks the last successful one. For large bodies, use `get_latest_fetches`.
    """
    return dedup_last(
        parse_valid_documents(responses, feed), [feed.subject], FETCH_ORDER
    )


def get_latest_fetches(
    responses: DataFrame,
    feed: Feed,
    subjects: DataFrame | None = None,
    per: Sequence[str] = (),
) -> Reading:
    """Return the latest readable document for each of `subjects` and each value of `per`, along
    with any newer unreadable fetches that were skipped.

    Fetches are ranked without their bodies, and only the latest are parsed. The full history is
    parsed only for keys whose latest fetch is unreadable.
    """
    keys = [feed.subject, *per]
    fetches = responses.select(*keys, *FETCH_ORDER)
    if subjects is not None:
        fetches = join_null_safe(fetches, subjects, [feed.subject], "left_semi")
    latest_fetches, metrics = stage_with_metrics(
        dedup_last(fetches, keys, FETCH_ORDER), since=F.min(F.unix_micros("fetched_at"))
    )
    # This filter is pushed down to the scan, skipping all history before the oldest required fetch.
    recent = responses.where(
        F.col("fetched_at") >= F.timestamp_micros(F.lit(metrics["since"] or 0))
    )
    latest_responses = recent.join(latest_fetches, "doc_id", "left_semi")
    latest = Reading.of(stage(parse_outcomes(latest_responses, feed)), feed)

    failed_keys = stage(latest.unreadable.select(*keys))
    history = Reading.of(
        stage(parse_outcomes(responses.join(failed_keys, keys), feed)), feed
    )
    fallbacks = dedup_last(history.documents, keys, FETCH_ORDER)
    fallback_fetches = fallbacks.select(*keys, F.struct(*FETCH_ORDER).alias("used"))
    skipped = history.unreadable.join(fallback_fetches, keys, "left").where(
        F.isnull("used") | (F.struct(*FETCH_ORDER) > F.col("used"))
    )
    return Reading(
        latest.documents.unionByName(fallbacks), skipped.select(*responses.columns)
    )
