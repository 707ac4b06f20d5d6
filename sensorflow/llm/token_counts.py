"""Token counts of whole documents, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.text import whole
from sensorflow.llm.tokenizers import TokenEncoder

ship_by_value(__name__)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file on the driver.  Null and empty texts
    have no tokens.  Huge texts are encoded in overlapping chunks; see ``TokenEncoder.encode``.
    """
    encoder = TokenEncoder(tokenizer, docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: len(encoder.encode(text)))

    rows = docs.select(F.col(id_col).alias(id_col), whole(text_col).alias("text"))
    counted = rows.select(F.col(id_col), F.octet_length("text").cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
