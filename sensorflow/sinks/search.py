"""Search-index documents as bulk requests.

Each document gets an id derived from ``seq``, so a retried request replaces
documents instead of adding copies.  ``bulk_lines`` renders newline-delimited
bulk bodies (an action line, then the document) as a DataFrame of strings
that can be written as files or sent per partition by ``send_bulk``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(documents: DataFrame, index: str = "sensor", doc_type: str | None = "readingdata",
               id_column: str = "seq", fields: tuple[str, ...] = ("sensor_id", "temperature", "timestamp")
               ) -> DataFrame:
    """Two rows per document: the ``index`` action with its id, then the document JSON."""
    meta = [F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")]
    if doc_type:
        meta.insert(1, F.lit(doc_type).alias("_type"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in fields]))
    return documents.select(F.explode(F.array(action, source)).alias("value"))


def write_bulk_files(documents: DataFrame, path: str, **kwargs) -> None:
    """Write bulk bodies as text files (one request body per file)."""
    bulk_lines(documents, **kwargs).write.mode("overwrite").text(path)


def send_bulk(documents: DataFrame, client_factory: Callable[[], object],
              batch_size: int = 5_000, **kwargs) -> None:
    """Send bulk bodies per partition through ``client.bulk(body)``."""

    def send_partition(rows):
        client = client_factory()
        body = []
        for row in rows:
            body.append(row["value"])
            if len(body) >= 2 * batch_size:
                client.bulk("\n".join(body) + "\n")
                body = []
        if body:
            client.bulk("\n".join(body) + "\n")

    bulk_lines(documents, **kwargs).foreachPartition(send_partition)
