"""Items that suit a user, learned from what users with similar taste interacted with.

Users are placed in a space of few dimensions by factorising who interacted with what, and grouped
there by taste. Each taste ranks all items by how many of its users have them; a user gets the
first items of the list that are new to them. Work and output grow with the number of users and of
(user, item) pairs, never with users times items.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored

TASTES = 12
#: A taste's shares count as if so many users of average taste belonged to it as well.
AVERAGE_USERS = 1000
OUTPUT = "user_id BIGINT, rank INT, item_id BIGINT, score DOUBLE"


def user_tastes(pairs: DataFrame, tastes: int = TASTES) -> DataFrame:
    """``user_id`` and ``taste`` (from 0) for each user of ``pairs`` (``user_id``, ``item_id``, ``times``).

    The factorisation takes 32-bit ids, so it gets hashes. The few users whose hashes are equal share
    a taste; nothing else of theirs is mixed up.
    """
    rated = pairs.select(
        F.hash("user_id").alias("user"), F.hash("item_id").alias("item"), F.log1p("times").cast("float").alias("rating")
    )
    model = ALS(rank=16, maxIter=8, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=1).fit(rated)
    placed = model.userFactors.select("id", array_to_vector("features").alias("place"))
    placed = stored(Normalizer(inputCol="place", outputCol="features").transform(placed).select("id", "features"), "tastes")
    grouped = KMeans(k=tastes, maxIter=20, seed=1).fit(placed).transform(placed)
    users = pairs.select("user_id").distinct().withColumn("id", F.hash("user_id"))
    return users.join(grouped.select("id", F.col("prediction").alias("taste")), "id").select("user_id", "taste")


def _ranked_items(known: DataFrame, tastes: int) -> DataFrame:
    """All items in each taste's order: ``taste``, ``position`` (from 1), ``item_id``, ``score``.

    ``known`` has a row for each user and item, with the user's taste.
    """
    users = known.select("taste", "user_id").distinct().groupBy("taste").agg(F.count("*").alias("users"))
    everyone = users.agg(F.sum("users")).first()[0]
    counts = known.groupBy("taste", "item_id").agg(F.count("*").alias("having"))
    items = counts.groupBy("item_id").agg((F.sum("having") / F.lit(everyone)).alias("usual"))
    listed = items.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))))
    score = (F.coalesce("having", F.lit(0)) + AVERAGE_USERS * F.col("usual")) / (F.col("users") + AVERAGE_USERS)
    scored = (
        listed.join(F.broadcast(users), "taste")
        .join(counts, ["taste", "item_id"], "left")
        .select("taste", "item_id", score.alias("score"))
    )
    # Ranked in ranges of the whole order, so that no task sorts all items of a taste.
    ranges = scored.repartitionByRange("taste", F.desc("score"), "item_id").withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "scored-items")
    sizes = ranges.groupBy("taste", "range").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("taste").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("taste", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("taste", "range").orderBy(F.desc("score"), "item_id"))
    return ranges.withColumn("within", within).join(F.broadcast(before), ["taste", "range"]).select(
        "taste", "item_id", "score", (F.col("before") + F.col("within")).cast("int").alias("position")
    )


def recommend_items(events: DataFrame, k: int = 10, tastes: int = TASTES) -> DataFrame:
    """For each user of the events the ``k`` best items they never interacted with, best first.

    Repeated interactions weigh more, by their logarithm; all types weigh the same. A user who knows
    all but a few items gets those few. ``score`` is the share of users of the same taste that have
    the item, smoothed.
    """
    pairs = stored(events.groupBy("user_id", "item_id").agg(F.count("*").alias("times")), "pairs")
    if pairs.isEmpty():
        return events.sparkSession.createDataFrame([], OUTPUT)
    known = stored(pairs.join(user_tastes(pairs, tastes), "user_id").select("user_id", "item_id", "taste"), "known")
    items = stored(_ranked_items(known, tastes), "ranked-items")
    # Of a list's first k + n items, a user who knows n items doesn't know k at least.
    reach = known.groupBy("user_id", "taste").agg((F.count("*") + k).cast("int").alias("reach"))
    offered = reach.select("user_id", "taste", F.explode(F.sequence(F.lit(1), "reach")).alias("position"))
    new = offered.join(items, ["taste", "position"]).join(known, ["user_id", "item_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy("position")
    return (
        new.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "item_id", "score")
    )
