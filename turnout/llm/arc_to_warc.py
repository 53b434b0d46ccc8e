"""Convert legacy ARC archives to WARC, deduplicating payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.errors import raise_on_violations
from turnout.llm.arc import FILEDESC_SCHEME, read_arc
from turnout.llm.record_files import TRUNCATED
from turnout.llm.warc import write_warc
from turnout.operators.dedup import dedup_first
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

# Below this payload size, a revisit record saves too little to be worth the indirection.
MIN_REVISIT_BYTES = 1000
# The WARC standard's profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def convert_archives(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    original_first: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one WARC record per ARC record to a new directory, and return any faults found.

    Among complete HTTP responses with identical payloads of at least `min_revisit_bytes`, the first
    stays a response and the rest become revisit records that reference it. `original_first` is the
    sort order over the columns of `to_warc_records` (default: earliest capture first), with file
    and offset as tiebreakers. With `strict`, any fault raises `FaultyInput` before
    anything is written.

    Empty payloads and duplicate records are converted normally, and empty input produces no
    records. The archives are read twice so that finding revisits does not shuffle payloads. The
    write shuffles them once if the revisit table is too large for Spark to broadcast.
    """
    records = to_warc_records(read_arc(spark, arc_path))
    index = stage(
        records.withColumn("payload_bytes", F.length("payload")).drop("payload")
    )
    faults = index.where("fault IS NOT NULL").select("file", "offset", "fault")
    if strict:
        raise_on_violations(faults, "damaged places in the archives")
    order_by = F.asc("date") if original_first is None else original_first
    revisits = stage(
        _find_revisits(
            index.where(F.col("payload_bytes") >= min_revisit_bytes), order_by
        )
    )
    write_warc(
        _apply_revisits(records.where("payload IS NOT NULL"), revisits), warc_path
    )
    return faults


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Map each row from `read_arc` to the equivalent WARC record.

    A filedesc record becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything
    else becomes `resource`. The id is a UUID derived from file and offset, so it is stable across
    reruns on the same files. WARC requires a date, so invalid dates default to the Unix epoch.
    """
    url = F.col("url")
    is_http = F.isnotnull("http_head")
    is_filedesc = url.startswith(FILEDESC_SCHEME) & ~is_http
    record_type = (
        F.when(is_filedesc, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        F.when(is_http, "application/http;msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    has_ip_address = F.col("ip_address").rlike(
        r"^(?!0\.0\.0\.0$)[0-9a-fA-F]*[.:][0-9a-fA-F.:]+$"
    )
    return arc_records.select(
        "file",
        "offset",
        record_type.alias("record_type"),
        _name_based_uuid(F.concat_ws("#", "file", "offset")).alias("record_id"),
        F.coalesce("date", F.timestamp_seconds(F.lit(0))).alias("date"),
        F.when(~is_filedesc, F.replace(url, F.lit(" "), F.lit("%20"))).alias(
            "target_uri"
        ),
        F.when(has_ip_address & ~is_filedesc, F.col("ip_address")).alias("ip_address"),
        F.when(F.col("fault") == TRUNCATED, "unspecified").alias("truncated"),
        F.when(~is_filedesc, F.sha1("payload")).alias("payload_digest"),
        content_type.alias("content_type"),
        "http_head",
        "payload",
        "fault",
    )


def _name_based_uuid(name: Column) -> Column:
    """Format the SHA-1 of `name` as a UUID, with the version 5 and variant digits set."""
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), pattern, r"<urn:uuid:$1-$2-5$3-8$4-$5>")


def _find_revisits(index: DataFrame, order_by: Column) -> DataFrame:
    """Return the id of each response with a duplicate payload, and a reference to its original."""
    responses = index.where("http_head IS NOT NULL AND fault IS NULL")
    originals = dedup_first(
        responses, ["payload_digest"], [order_by, "file", "offset"]
    ).selectExpr(
        "payload_digest",
        "record_id AS refers_to",
        "target_uri AS refers_to_uri",
        "date AS refers_to_date",
    )
    joined = join_null_safe(
        responses.select("record_id", "payload_digest"), originals, ["payload_digest"]
    )
    return joined.where("record_id != refers_to").drop("payload_digest")


def _apply_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Convert duplicates to revisits, dropping the payload but keeping its digest and HTTP head."""
    is_revisit = F.isnotnull("refers_to")
    return records.join(revisits, "record_id", "left").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
