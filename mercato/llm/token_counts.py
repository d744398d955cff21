"""Token counts of whole texts, for planning budgets before anything is encoded for good.

Texts go to the workers as Arrow batches and only lengths come back. Within a batch the
texts are dealt into parts of about equal size, and a long text is cut at spaces where the
tokenizer would cut it too, so that no single call holds more than a bounded amount.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import word_encoder


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text as the ``tokenizers`` library counts them with ``tokenizer_file``.

    No special tokens are added; special strings inside a text count as the library treats
    them by default. A null text has the count of an empty one, 0.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(word_encoder.count_tokens(texts.tolist(), tokenizer_file), dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Per row: size in bytes and tokens, and whether it has more than ``limit`` tokens.

    Rows are treated one by one, so repeated rows give repeated results and an empty table
    gives an empty one; other columns are ignored.
    """
    sized = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col(text), tokenizer_file).alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
