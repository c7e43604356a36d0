"""Write web pages to WARC archives with payload deduplication, and read them back."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    inline,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    transform,
    translate,
    when,
)

from daymark.llm.expressions import null_to_empty
from daymark.llm.warc_source import DEFAULT_SCHEMA, WarcSource
from daymark.operators.joins import join_lookup
from daymark.sources.files import Folder
from daymark.sources.workspace import checkpoint

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable predicate pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str | None = None,
) -> DataFrame:
    """Read the WARC records under ``path`` that match ``where``, using ``schema``. Missing headers are null.

    Only ``where`` is pushed down. Spark keeps one set of pushed predicates per loaded Python data source, so
    downstream filters could otherwise leak between two uses of the same DataFrame.
    """
    register_warc(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    records = reader.load(Folder(spark, path).root)
    return (records if where is None else records.filter(where)).select(
        inline(array(struct("*")))
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(page_id: Column) -> Column:
    hex_digest = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    target: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to ``target``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response record and its duplicates as revisit records that reference it. Payloads are shuffled only if there
    are too many duplicate digests to broadcast.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Null ids sort lowest. Duplicates that share the response's id are also written as responses.
    """
    spark = pages.sparkSession
    uri = coalesce("url", lit("about:blank")).alias("uri")
    pages = pages.select(
        col("page_id").cast("long"),
        uri,
        null_to_empty("html").cast("binary").alias("body"),
    )
    pages = pages.withColumn("digest", payload_digest("body"))
    by_digest = pages.filter(length("body") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(struct("page_id", "uri")).alias("last"), count("*").alias("pages")
    )
    originals = (
        originals.filter("pages > 1")
        .select("digest", "last.*")
        .toDF("digest", "original_id", "original_uri")
    )
    original_id = col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    date = lit(
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    columns = {
        "warc_type": when(is_revisit, "revisit").otherwise("response"),
        "warc_record_id": _record_id(col("page_id")),
        "warc_date": date,
        "warc_target_uri": col("uri"),
        "warc_page_id": col("page_id"),
        "warc_payload_digest": concat(lit("sha1:"), "digest"),
        "warc_profile": when(is_revisit, REVISIT_PROFILE),
        "warc_refers_to": when(is_revisit, _record_id(original_id)),
        "warc_refers_to_target_uri": when(is_revisit, col("original_uri")),
        "warc_refers_to_date": when(is_revisit, date),
        "content_type": lit("application/http; msgtype=response"),
        "http_head": format_string(_HTTP_HEAD, length("body")),
        "payload": when(~is_revisit, col("body")),
    }
    records = join_lookup(pages, originals, ["digest"]).select(
        *(value.alias(name) for name, value in columns.items())
    )
    register_warc(spark)
    records.write.format("warc").mode("append").save(Folder(spark, target).root)


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """List the records written by :func:`archive_pages`, recomputing sizes and digests from the stored payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a revisit's original
    page id) and ``url``. Revisits take the size and digest of their response, or nulls if it is missing.
    """
    base_ddl = "warc_type string, warc_page_id long, warc_target_uri string"
    renames = {
        "warc_page_id": "page_id",
        "warc_type": "record_type",
        "warc_target_uri": "url",
    }
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    responses = read_warc(
        spark,
        path,
        f"{base_ddl}, warc_record_id string, payload binary",
        "warc_type = 'response'",
    )
    responses = checkpoint(
        responses.withColumns(payload_stats).drop("payload").withColumnsRenamed(renames)
    )
    revisits = read_warc(
        spark, path, f"{base_ddl}, warc_refers_to string", "warc_type = 'revisit'"
    )
    revisits = checkpoint(
        revisits.withColumnsRenamed(renames | {"warc_refers_to": "warc_record_id"})
    )
    originals = responses.select(
        "warc_record_id", col("page_id").alias("refers_to"), *payload_stats
    ).distinct()
    captures = responses.unionByName(
        join_lookup(revisits, originals, ["warc_record_id"]), allowMissingColumns=True
    )
    return captures.select("page_id", *payload_stats, "record_type", "refers_to", "url")
