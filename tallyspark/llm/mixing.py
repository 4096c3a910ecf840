"""Mixing sources to target weights with hash thresholds instead of a sort.

A source whose target is below its size keeps the documents whose hash lies under a threshold; one
whose target is above repeats all its documents as often as they fit and takes the rest by
threshold. The threshold comes from nested histograms: words are summed by source and hash bucket,
and only the bucket in which the budget runs out is split further. The one document at the threshold is taken
in part, so that even a source of few large documents meets its target.

Spark brings one row per source to the driver, never more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyspark.llm.tables import kept, read

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: Hash bits, and how many of them each histogram splits by.
BITS, DIGIT = 36, 12

_PLAN = StructType(
    [
        StructField("plan_source", StringType()),
        StructField("source_size", LongType()),
        StructField("target", DoubleType()),
        StructField("whole", LongType()),
        StructField("threshold", LongType()),
        StructField("edge_share", DoubleType()),
    ]
)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_key(*columns: str) -> Column:
    """A document's fixed place between 0 and 2**36, from its content; reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS)


def targets(sizes: Sequence[int], weights: Sequence[float], most: int = MAX_COPIES) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    What a limit cuts off is shared among the others by weight, until no share is above its limit.
    """
    shares = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(sizes))
    while free:
        scale = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * scale > most * sizes[i]}
        for i in full or free:
            shares[i] = float(most * sizes[i]) if full else weights[i] * scale
        if not full:
            break
        left -= sum(shares[i] for i in full)
        free -= full
    return shares


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """How each source is mixed: whole repeats, the hash threshold of the rest, and the share taken at it.

    ``sized`` has ``source``, ``size`` and ``key`` (see ``document_key``). Weights go to the
    sources in code-point order, null last, repeating.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(totals))])
    plan = {}
    for row, size, target in zip(totals, sizes, wanted):
        whole = int(target // size) if size else 0
        plan[row["source"]] = (size, target, whole)
    found = budget_thresholds(sized, {name: target - whole * size for name, (size, target, whole) in plan.items()})
    return spark.createDataFrame([(name, *p, *found[name]) for name, p in plan.items()], _PLAN)


def budget_thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, tuple[int, float]]:
    """For each source the ``key`` below which its rows fit into its budget, and the share of the rows at it that still fits."""
    plan = {name: [0, float(budget), 0.0] for name, budget in budgets.items()}
    for shift in range(BITS - DIGIT, -1, -DIGIT):
        _refine(sized, plan, shift)
    return {name: (base, share) for name, (base, _, share) in plan.items()}


def _refine(sized: DataFrame, plan: dict, shift: int) -> None:
    """Moves each source's threshold over the next digit's buckets that its budget still covers."""
    if not plan:
        return
    state = sized.sparkSession.createDataFrame(
        [(name, base, budget) for name, (base, budget, _) in plan.items()], "plan_source string, base long, budget double"
    )
    inside = sized.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("plan_source"))).where(
        (F.col("key") >= F.col("base")) & (F.col("key") < F.col("base") + (1 << (shift + DIGIT)))
    )
    buckets = inside.groupBy("source", "budget", F.shiftright("key", shift).alias("bucket")).agg(
        F.sum("size").alias("size")
    )
    so_far = Window.partitionBy("source").orderBy("bucket")
    edge = (
        buckets.withColumn("after", F.sum("size").over(so_far))
        .where("after > budget")
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "after", "size")).alias("edge"))
        .collect()
    )
    found = {r["source"]: r["edge"] for r in edge}
    for name, p in plan.items():
        if name in found:
            bucket, after, size = found[name]
            p[0], p[1] = bucket << shift, p[1] - (after - size)
            p[2] = p[1] / size
        elif p[1] > 0:
            p[:] = p[0] + (1 << (shift + DIGIT)), 0.0, 0.0


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``taken``, how many words the mix takes of each, repeats counted."""
    share = F.when(F.col("key") < F.col("threshold"), 1.0).when(F.col("key") == F.col("threshold"), F.col("edge_share")).otherwise(0.0)
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "taken", F.col("whole") * F.col("size") + F.round(share * F.col("size")).cast("long")
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2 and 1 takes.

    ``size`` counts the document's words (null text: 0). Documents with the same id and text are
    taken together.
    """
    sized = kept(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size"), document_key("doc_id", "text").alias("key")
        ),
        "sizes",
    )
    return take(sized, mixing_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each once, with ``taken``: how many of their words to train on.

    ``copies`` tells how often to use a document for that; one document a source may be cut in its last
    copy. Documents that the mix doesn't take are left out. Columns named ``copies`` or ``taken`` are replaced.
    """
    work = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        "source",
        word_count("text").alias("size"),
        document_key("doc_id", "text").alias("key"),
    )
    plan = mixing_plan(kept(work.select("source", "size", "key"), "sizes"))
    taken = take(work, plan).where("taken > 0").withColumn("copies", F.ceil(F.col("taken") / F.col("size")))
    return taken.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in ("copies", "taken")), "copies", "taken")
