"""Token counts of documents, and what any context limit would keep of them.

Documents are reduced to a histogram of their exact encoded lengths. Sums over the longer and the
shorter lengths then answer totals, quantiles and truncated totals for every limit at once.
"""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import kept, read

#: How the vocabulary's byte-pair encoding splits a text first.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it, in runs too long for its search.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths per block of the two-level running sums.
BLOCK = 1024


class Counter:
    """Counts tokens by a file of byte-pair ranks."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        make = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.encode, self.encode_piece = make(PATTERN).encode_ordinary, make("(?s).+").encode_ordinary

    def count(self, text: str) -> int:
        """The number of tokens of a whole text.

        A run of white space is one piece of its own, but for its last character if more text follows. The
        pattern's search fails on very long runs, so these are cut out here.
        """
        total, at = 0, 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self.encode(text[at : run.start()])) + len(self.encode_piece(text[run.start() : end]))
            at = end
        return total + len(self.encode(text[at:]))


def token_count(text: Column, vocabulary: bytes) -> Column:
    """The number of tokens of each whole text (null: 0), by a file of byte-pair ranks."""
    loaded: list[Counter] = []

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(Counter(vocabulary))
        return pa.array([loaded[0].count(t.as_py() or "") for t in column], pa.int64())

    return count(text)


def context_limits(lengths: DataFrame) -> DataFrame:
    """For every length that occurs (column ``tokens``), what a context limit of it means.

    ``documents`` have exactly this length and ``fitting`` at most; ``quantile`` is the latter's
    share. ``tokens_fitting`` are in documents that fit, ``tokens_truncated`` remain if longer ones
    are cut at the limit, and ``tokens_total`` is everything.
    """
    histogram = kept(
        lengths.groupBy("tokens").agg(F.count("*").alias("documents")).withColumn("block", F.floor(F.col("tokens") / BLOCK)),
        "lengths",
    )
    size = F.col("tokens") * F.col("documents")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(size).alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
    )
    total = histogram.agg(F.sum("documents").alias("d_all"), F.sum(size).alias("tokens_total"))
    within = Window.partitionBy("block").orderBy("tokens")
    summed = histogram.join(blocks, "block").select(
        "tokens",
        "documents",
        (F.col("d_before") + F.sum("documents").over(within)).alias("fitting"),
        (F.col("t_before") + F.sum(size).over(within)).alias("tokens_fitting"),
    )
    all_documents, tokens_total = total.first()
    longer = F.lit(all_documents) - F.col("fitting")
    return summed.select(
        F.col("tokens").alias("context_limit"),
        "documents",
        "fitting",
        (F.col("fitting") / F.lit(all_documents)).alias("quantile"),
        "tokens_fitting",
        (F.col("tokens_fitting") + longer * F.col("tokens")).alias("tokens_truncated"),
        F.lit(tokens_total).cast("long").alias("tokens_total"),
    )


def document_token_lengths(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Context limits over all documents; ``vocabulary`` is a rank file.

    Its default is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_bytes()
    return context_limits(read(spark, data_dir, "documents").select(token_count(F.col("text"), ranks).alias("tokens")))
