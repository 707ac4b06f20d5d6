"""Web pages as WARC archives, and one ordered index over all of them.

Pages are written as WARC/1.1 response records; later readers find a page whose payload another page
has too as a revisit record that refers to it.  Reading the archives gives one sorted run of captures
per archive.  The runs are cut into common key ranges, and each range is merged by a loser tree, which
leaves the captures of every URL in order of time, and all URLs in order of their keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm import loser_tree
from sensorflow.llm.loser_tree import LoserTree
from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import whole

ship_by_value(__name__)
ship_by_value(loser_tree.__name__)

CAPTURE = ("run long, url_key string, captured_at string, id long, url string, archive string, offset long, "
           "length long, record_type string, refers_to long, payload_bytes long, payload_digest string")
END = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 1000, archive_bytes: int = 16 << 20) -> None:
    """Write one record per page below ``path``, in archives of about ``archive_bytes``, at most eight
    times that or a single page.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest id is a
    response and the others revisit it; all smaller payloads are responses.  Null html is an empty
    payload, a page without id or URL lacks that header, and white space in a URL is escaped.
    """
    tables = WorkTables(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), captured_at.alias("at"),
                        whole(html_col).alias("html"))
    rows = rows.withColumns({"bytes": F.octet_length("html"), "digest": F.sha1(F.col("html").cast("binary"))})
    payloads = rows.groupBy("digest", "bytes").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    payloads = tables.keep(payloads, "payloads")
    mean = payloads.agg(F.sum(F.col("bytes") * F.col("n")) / F.sum("n")).first()[0] or 1.0
    originals = tables.keep(payloads.filter((F.col("n") > 1) & (F.col("bytes") >= revisit_bytes))
                            .select("digest", "original"), "originals")
    records = join_sized(rows, originals, ["digest"], "left")
    # The writer can only count records, so pages that are much longer than most go to archives of their
    # own.  Each level is eight times as long as the one below; there are ten or so at most.
    level = F.greatest(F.lit(0), F.floor(F.log(8.0, F.col("bytes") / mean)))
    levels = [r[0] for r in payloads.select(level).distinct().collect()] or [0]
    for at in levels:
        (records.filter(level == at).select(_record()).write.mode("errorifexists" if at == levels[0] else "append")
         .option("lineSep", END).option("maxRecordsPerFile", max(1, int(archive_bytes / (mean * 8 ** at)))).text(path))


def _record() -> Column:
    """A record without its closing line ends, which the writer puts between rows."""
    again = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))))
    return F.concat(header, F.lit(END), http, F.when(again, "").otherwise(F.col("html")))


def read_captures(spark: SparkSession, path: str, rows_per_range: int = 200_000) -> DataFrame:
    """All captures of the archives below ``path``, ordered by URL key, time and id.

    The order is that of the partitions and of the rows in them.  ``offset`` and ``length`` locate a
    record in its ``archive``.  Payload size and digest are those of the full payload, taken from the
    payload itself for responses.  An empty folder of archives gives an empty result.
    """
    tables = WorkTables(spark, "captures")
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = tables.keep(archives.mapInArrow(_sorted_runs, CAPTURE), "runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // rows_per_range))
    # The exchange may mix a run's rows; sorting by one number puts them back in order.
    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "id").sortWithinPartitions("run")
            .mapInArrow(_merged_runs, CAPTURE).drop("run"))


def url_key(url: str | None) -> str:
    """Host parts from the last to the first, then path and query, so that a site's pages stay together."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _records(archive: str, content: bytes) -> Iterator[dict]:
    at = 0
    while at < len(content):
        split = content.index(END.encode(), at)
        fields = dict(line.split(": ", 1) for line in content[at:split].decode().split("\r\n")[1:])
        block = split + 4
        end = block + int(fields["Content-Length"])
        body = content.index(END.encode(), block) + 4
        payload = memoryview(content)[body:end]
        revisit = fields["WARC-Type"] == "revisit"
        size = content[block:body].rpartition(b"Content-Length: ")[2]
        url = fields.get("WARC-Target-URI")
        yield {"url_key": url_key(url), "captured_at": fields.get("WARC-Date", ""), "id": _page(fields["WARC-Record-ID"]),
               "url": url, "archive": archive, "offset": at, "length": end + 4 - at, "record_type": fields["WARC-Type"],
               "refers_to": _page(fields.get("WARC-Refers-To", "")),
               "payload_bytes": int(size) if revisit else len(payload),
               "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()}
        at = end + 4


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _order(capture: dict) -> tuple:
    """Range partitioning puts nulls first, and so does this."""
    return capture["url_key"], capture["captured_at"], capture["id"] is not None, capture["id"] or 0


def _batch(captures: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(captures, schema=pa.schema(
        [(name, kinds[kind]) for name, kind in (field.split() for field in CAPTURE.split(", "))]))


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run per archive; ``run`` holds a hash of the archive above the place in the run."""
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"]):
            captures = sorted(_records(archive.as_py(), content.as_py()), key=_order)
            number = int.from_bytes(hashlib.sha1(archive.as_py().encode()).digest()[:4], "big") >> 1
            for place, capture in enumerate(captures):
                capture["run"] = number << 32 | place
            yield _batch(captures)


def _merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    captures = [row for batch in batches for row in batch.to_pylist()]
    if not captures:
        return
    cuts = np.flatnonzero(np.diff([c["run"] >> 32 for c in captures])) + 1
    runs = [captures[a:b] for a, b in zip([0, *cuts], [*cuts, len(captures)])]
    merged = [runs[run][place] for run, place in LoserTree([[_order(c) for c in run] for run in runs])]
    for at in range(0, len(merged), 10_000):
        yield _batch(merged[at:at + 10_000])
