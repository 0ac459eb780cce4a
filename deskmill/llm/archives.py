"""Archive web pages as WARC records with deduplicated payloads, and restore them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.frames import limit_arrow_batch_bytes, store
from deskmill.llm.warc_source import PARTITION_BYTES, WarcSource, plan_splits
from deskmill.tables import filesystem

PAGE_ID_FIELD = "Page-ID"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | None = None,
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Read records from a WARC file or directory. A corrupt file fails the read with an error naming the file.

    Header column filters in ``predicate`` are pushed down, so payloads of non-matching records are not read.
    Each task reads about ``partition_bytes``. Only files larger than ``split_bytes`` are split across tasks, because
    splitting requires an extra scan of their headers.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads, min_partitions=spark.sparkContext.defaultParallelism
    )
    qualified_path = filesystem.qualify_path(spark, path)
    splits = plan_splits(spark, qualified_path, split_bytes, partition_bytes)
    records = reader.load(qualified_path, partition_bytes=partition_bytes, cuts=splits)
    # Spark 4.1 applies the predicates last pushed into a Python source to every use of the DataFrame, which loses rows.
    # A non-deterministic filter blocks further pushdown, so downstream predicates affect only their own query.
    return (records if predicate is None else records.where(predicate)).where(
        F.spark_partition_id() >= 0
    )


def write_warc(records: DataFrame, folder: str, **options: int) -> None:
    """Append records with the ``read_warc`` schema to a directory as new WARC files."""
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.format("warc").options(**options).mode("append").save(
        filesystem.qualify_path(spark, folder)
    )


def archive_pages(pages: DataFrame, folder: str, captured_at: datetime) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``; ``captured_at`` is in UTC.

    Among pages with identical payloads, the largest id becomes a response record and the rest become revisit records
    that reference it. Null html becomes an empty payload, a null url or id omits that header, and null ids sort lowest.
    Rows tied for the largest id all become responses with the same record id. Long pages are not split across records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    payload_groups = captures.groupBy("content").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")
    )
    duplicate_groups = store(
        payload_groups.where(F.col("copies") > 1).drop("copies").dropna()
    )

    def build_record_id(id_col: str) -> Column:
        digest = F.md5(F.concat_ws("/", id_col, "content", warc_date))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    warc_date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("holder")
    )
    http_header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    headers = {
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
    }
    records = captures.join(duplicate_groups, "content", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        warc_date.alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, build_record_id("holder")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32_sha1("payload")).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(http_header_prefix), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def restore_pages(
    spark: SparkSession, folder: str, **payload_exprs: Column
) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id) and full ``payload`` per archived page.

    ``payload_exprs`` are expressions over ``payload`` to return in its place, which avoids shuffling it. A revisit
    whose response is missing from the directory has null ``refers_to`` and payload columns.
    """
    page_cols = F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias(
        "page_id"
    ), F.col("target_uri").alias("url")
    payload_cols = {
        name: expr.alias(name)
        for name, expr in (payload_exprs or {"payload": F.col("payload")}).items()
    }
    responses = read_warc(spark, folder, F.col("record_type") == "response")
    responses = store(
        responses.select(*page_cols, "record_type", "record_id", *payload_cols.values())
    )
    revisits = read_warc(
        spark, folder, F.col("record_type") == "revisit", payloads=False
    )
    revisits = revisits.select(
        *page_cols, "record_type", F.col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    restored_df = revisits.join(originals, "record_id", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return restored_df.select(
        "page_id", "url", "record_type", "refers_to", *payload_cols
    )


def base32_sha1(payload: Column | str) -> Column:
    """Compute a SHA-1 digest in uppercase RFC 4648 base32; every ten hex digits map to eight characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    limit_arrow_batch_bytes(spark)
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
