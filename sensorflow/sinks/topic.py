"""Publishing message text to a topic of a message broker (no message key)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, bootstrap: str, topic: str = "sinktest",
            value: str = "value") -> None:
    """Append ``messages[value]`` to ``topic``.  At-least-once: a retry may repeat messages."""
    (messages.select(messages[value].cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap)
     .option("topic", topic)
     .save())
