"""Token counts of whole texts without writing their tokens.

Most words of a text are tokens of the vocabulary. Which vocabulary strings encode alone as
one token is proved once per process; such words count one at once. Only the remaining
distinct words are merged (``kassa.llm.bpe``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.bpe import Encoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether the text
    has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file. A null text counts as empty (0
    bytes, 0 tokens); repeated rows and null ids are kept as they are; other columns of
    ``docs`` are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(Encoder.of(definition.value).counts(texts.to_pylist()), pa.int64())

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
