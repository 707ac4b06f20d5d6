"""Setting fields of a key-value hash from the executors.

Rows ``(hash, field, value)`` are written per partition through one client
per partition, with all writes of the partition pipelined into one round
trip.  The client comes from a factory so that any store with an ``hset`` /
``pipeline`` interface works; setting the same fields again is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_hash_fields(fields: DataFrame, client_factory: Callable[[], object]) -> None:
    """``HSET hash field value`` for every row, one pipelined client per partition."""

    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
            pending += 1
            if pending >= 10_000:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close is not None:
            close()

    fields.select("hash", "field", "value").foreachPartition(write_partition)
