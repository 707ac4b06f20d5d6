"""Labelled outputs: results tagged with a channel name, written to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_labelled(df: DataFrame, path: str, channel: str | None = None,
                   channel_column: str = "channel") -> None:
    """Write ``df`` under ``path`` partitioned by channel.

    With ``channel`` every row is labelled with that constant; otherwise the
    rows already carry ``channel_column`` (for example main and side outputs
    of one pass), and each channel lands in its own sub-folder.
    """
    if channel is not None:
        df = df.withColumn(channel_column, F.lit(channel))
    df.write.mode("overwrite").partitionBy(channel_column).parquet(path)
