"""Token ids of whole texts and back, by batched merge rounds (``kassa.llm.bpe``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.bpe import Encoder
from kassa.llm.texts import portions, released

#: Token ids that a worker turns into text at once.
DECODED_AT_ONCE = 500_000


def encoder(spark, tokenizer: str):
    """A function of a text column that gives its token ids (array of int, never null). Ids are
    passed on portion by portion, so that a worker never holds those of a whole batch."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder.of(definition.value)
        for texts in batches:
            for part in portions(texts):
                encoded = encoder.ids(part)
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))
        encoder.forget()
        released()

    return token_ids


def decoder(spark, tokenizer: str):
    """A function of a column of token ids that gives their text: the vocabulary's tokens,
    joined by a blank, as a tokenizer file without a decoder states them. Texts are passed on
    part by part."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(Encoder.of(definition.value).vocabulary.tokens)
        for ids in batches:
            start, sizes = 0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
            while start < len(ids):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + DECODED_AT_ONCE, side="right")))
                offsets = np.r_[0, sizes[start:end] - before].astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(offsets), tokens.take(ids.slice(start, end - start).flatten()))
                yield pc.binary_join(words, " ")
                start = end
        released()

    return decoded


def encode(docs: DataFrame, tokenizer: str, text: Column | str = "text") -> DataFrame:
    """doc_id and ``token_ids`` of every row of ``docs``.

    ``tokenizer`` is the path of a BPE file. No begin or end token is added; special strings
    inside a text become their tokens. A null or empty text has no tokens; repeated rows
    stay; other columns are ignored.
    """
    return docs.select("doc_id", encoder(docs.sparkSession, tokenizer)(text).alias("token_ids"))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` as column ``decoded``; no ids or null
    give the empty text."""
    return encoded.withColumn("decoded", decoder(encoded.sparkSession, tokenizer)("token_ids"))
