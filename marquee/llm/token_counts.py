"""How many tokens each text has under a stored tokenizer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import encoder, slices


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``documents``.

    ``tokenizer`` is the path of a word-wise byte-level BPE file that every executor can read.
    Special strings inside a text count as one token; none are added. A null text counts as an
    empty one, repeated rows each give a row, and an empty table gives none. The pass is one
    narrow stage: distinct words are merged as ragged arrays (``byte_pairs``), nothing is
    shuffled.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer).encode
        return pa.array([len(ids) // 4 for run in slices(texts) for ids in encode(run)], pa.int64())

    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
