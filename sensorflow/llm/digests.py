"""Hashes of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value

ship_by_value(__name__)


def joined_sha256(lines: DataFrame, key: str, place: str, text: str, out: str) -> DataFrame:
    """``key`` and the SHA-256 of its lines in order of ``place``, joined by line feeds.

    Sorted lines stream through the hash, so a group of any size takes constant memory.
    """
    rows = lines.select(F.col(key).alias("key"), F.col(place).alias("place"), F.col(text).alias("text"))
    schema = rows.select("key", F.lit("").alias("sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, hashes = [], []
            for name, line in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                if running is not None and name == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        keys.append(current)
                        hashes.append(running.hexdigest())
                    current, running = name, hashlib.sha256()
                running.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["key"].type), pa.array(hashes, pa.string())],
                                             ["key", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["key"].type), pa.array([running.hexdigest()])],
                                             ["key", "sha256"])

    ordered = rows.repartition("key").sortWithinPartitions("key", "place")
    return ordered.mapInArrow(digest, schema).toDF(key, out)
