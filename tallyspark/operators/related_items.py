"""Items that the same users buy.

Users with an ordinary number of items are joined item by item. A user with very many items would give
far too many pairs that way, and such users say little about which items belong together. They count all
the same, but as a whole: items with the same heavy buyers and as many buyers in all are alike to every other
item, so they are compared as one profile, of which a few members are needed at most. Profiles with a single heavy
buyer in common are never paired: the smallest items of that buyer are the best of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored

#: Users who bought more items than this are heavy buyers.
HEAVY = 500
#: A heavy buyer's items are looked up in parts of about so many.
LOOKED_UP = 1000
#: About so many pairs of items are counted in one task.
PAIRS = 250_000
_RESULT = ("item_id", "related_item_id", "shared_buyers", "similarity")


def _similarity(shared: Column) -> Column:
    return shared / (F.col("buyers") + F.col("other_buyers") - shared)


def _first(rows: DataFrame, keys: str | list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each key, with their ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(*order))).where(F.col("rank") <= n)


def _best_known(pairs: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` best related items of each key. A pair found in several ways counts with its largest overlap."""
    # Dealt by key first: the pairs of one task before that may belong to very many items.
    whole = pairs.repartition(key).groupBy(key, "related_item_id").agg(F.max("shared_buyers").alias("shared_buyers"), F.max("similarity").alias("similarity"))
    return _first(whole, key, [F.desc("similarity"), "related_item_id"], n)


def _by_ordinary_buyers(bought: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of items with a common ordinary buyer; heavy buyers are counted as well."""
    ordinary = bought.where("NOT heavy").select("user_id", "item_id")
    # There are far more pairs than purchases, so the number of parts follows the pairs.
    squares = ordinary.groupBy("user_id").agg(F.count("*").alias("items")).agg(F.sum(F.col("items") * F.col("items"))).first()[0]
    parts = (squares or 0) // (2 * PAIRS) + 1
    ordinary = ordinary.repartition(parts, "user_id")
    other = ordinary.select("user_id", F.col("item_id").alias("related_item_id"))
    pairs = ordinary.join(other, "user_id").where("item_id < related_item_id").repartition(parts, "item_id", "related_item_id")
    pairs = pairs.groupBy("item_id", "related_item_id").agg(F.count("*").alias("common"))
    others = items.select(F.col("item_id").alias("related_item_id"), F.col("buyers").alias("other_buyers"), F.col("heavy").alias("other_heavy"))
    shared = F.col("common") + F.size(F.array_intersect("heavy", "other_heavy"))
    one_way = pairs.join(items, "item_id").join(others, "related_item_id").withColumn("shared_buyers", shared)
    one_way = one_way.withColumn("similarity", _similarity(F.col("shared_buyers")))
    both = F.array(F.struct("item_id", "related_item_id"), F.struct(F.col("related_item_id").alias("item_id"), F.col("item_id").alias("related_item_id")))
    return one_way.select(F.inline(both), "shared_buyers", "similarity")


def _by_one_heavy_buyer(wanted: DataFrame, named: DataFrame, k: int) -> DataFrame:
    """For each wanted profile the ``k + 1`` best items, if all had one heavy buyer in common with it.

    With one common buyer the items with the fewest buyers are the best, so a few items of each heavy buyer do.
    """
    bought = named.select(F.explode("heavy").alias("user_id"), F.col("item_id").alias("related_item_id"), F.col("buyers").alias("other_buyers"))
    smallest = _first(bought, "user_id", ["other_buyers", "related_item_id"], k + 1).drop("rank")
    open_to_one = wanted.where(1 / F.col("buyers") >= F.col("least")).select("profile", "buyers", F.explode("heavy").alias("user_id"))
    offered = open_to_one.join(smallest, "user_id").drop("user_id").distinct()
    best = _first(offered, "profile", ["other_buyers", "related_item_id"], k + 1)
    return best.withColumn("shared_buyers", F.lit(1).cast("long")).withColumn("similarity", _similarity(F.col("shared_buyers")))


def _by_several_heavy_buyers(wanted: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of profiles with two or more common heavy buyers that are at least as similar as ``least``.

    ``heavy`` lists the busiest buyers last. Profiles that have enough buyers in common meet at the first of
    them, with the others still to come, so the last ones of a list are never looked up.
    """
    # A little less, since the product is rounded.
    fewest = F.greatest(F.lit(2), F.ceil(F.col("least") * F.col("buyers") - 1e-6)).cast("int")
    looked_up = wanted.withColumn("fewest", fewest).where(F.size("heavy") >= F.col("fewest"))
    looked_up = looked_up.select("*", F.posexplode(F.slice("heavy", 1, F.size("heavy") - F.col("fewest") + 1)).alias("at", "user_id"))
    listed = profiles.where(F.size("heavy") > 1).select(
        F.col("profile").alias("other"), F.col("buyers").alias("other_buyers"), F.col("heavy").alias("other_heavy"),
        F.posexplode(F.slice("heavy", 1, F.size("heavy") - 1)).alias("other_at", "user_id"),
    )
    # Long lists are looked up in several parts.
    parts = listed.groupBy("user_id").agg(F.ceil(F.count("*") / LOOKED_UP).cast("int").alias("parts"))
    looked_up = looked_up.join(parts, "user_id").withColumn("part", F.pmod(F.hash("profile"), "parts")).drop("parts")
    # A few rows here can mean much work, so they are spread whatever their size.
    looked_up = looked_up.repartition(int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id", "part")
    listed = listed.join(parts, "user_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    most = F.least(F.size("heavy") - F.col("at"), F.size("other_heavy") - F.col("other_at"))
    met = looked_up.join(listed, ["user_id", "part"]).where(_similarity(most) >= F.col("least"))
    met = met.withColumn("common", F.array_intersect("heavy", "other_heavy")).where(F.col("common")[0] == F.col("user_id"))
    met = met.withColumn("shared_buyers", F.size("common").cast("long")).withColumn("similarity", _similarity(F.col("shared_buyers")))
    return met.where("shared_buyers > 1 AND similarity >= least").select("profile", "other", "shared_buyers", "similarity")


def _by_heavy_buyers(items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Candidates that share heavy buyers, for items where they may be among the ``k`` best.

    An item's overlap by heavy buyers alone is at most their part of its buyers. ``known`` has the best
    pairs found so far; items whose ``k``-th is better than that need no more. Common ordinary buyers are
    not counted here. Where there are any, the pair is known with its full overlap.
    """
    profile = ["heavy", "buyers"]
    named = items.where(F.size("heavy") > 0).withColumn("profile", F.min("item_id").over(Window.partitionBy(*profile)))
    named = stored(named, "item-profiles")
    # One more than k, since an item may meet itself.
    members = _first(named, "profile", ["item_id"], k + 1).select(F.col("profile").alias("other"), F.col("item_id").alias("related_item_id"))
    profiles = named.where("item_id = profile").select("profile", *profile)

    least = known.where(F.col("rank") == k).select("item_id", F.col("similarity").alias("least"))
    undecided = named.join(least, "item_id", "left").fillna(0.0, ["least"]).where(F.size("heavy") / F.col("buyers") >= F.col("least"))
    undecided = stored(undecided.select("item_id", "profile", "least"), "undecided-items")
    wanted = stored(undecided.groupBy("profile").agg(F.min("least").alias("least")).join(profiles, "profile"), "wanted-profiles")

    by_one = stored(_by_one_heavy_buyer(wanted, named, k), "related-by-one-heavy-buyer")
    found = by_one.where(F.col("rank") == k + 1).select("profile", F.col("similarity").alias("found"))
    wanted = wanted.join(found, "profile", "left").withColumn("least", F.greatest("least", "found")).drop("found")
    by_several = _by_several_heavy_buyers(wanted, profiles)
    # Equal overlaps go by id, and a profile is named by its smallest, so k + 1 profiles hold the k + 1 best items.
    best = _first(by_several, "profile", [F.desc("similarity"), "other"], k + 1).drop("rank").join(members, "other")
    columns = ["profile", *_RESULT[1:]]
    offered = _best_known(by_one.select(*columns).unionByName(best.select(*columns)), "profile", k + 1).drop("rank")
    return undecided.join(offered, "profile").where("item_id <> related_item_id").select(*_RESULT)


def related_items(events: DataFrame, k: int = 10, heavy: int = HEAVY) -> DataFrame:
    """For each purchased item the ``k`` others whose buyers overlap most with its own.

    ``similarity`` is the number of users who bought both over those who bought either; equal ones go by id.
    ``heavy`` changes how the result is found, never the result.
    """
    bought = events.where("interaction_type = 'purchase'").select("user_id", "item_id").distinct()
    bought = stored(bought, "purchases")
    many = bought.groupBy("user_id").agg(F.count("*").alias("items")).where(F.col("items") > heavy).select("user_id", "items", F.lit(True).alias("heavy"))
    bought = stored(bought.join(many, "user_id", "left").fillna(False, ["heavy"]), "purchases-by-buyer")
    # The busiest last.
    heavy_buyers = F.sort_array(F.collect_list(F.when(F.col("heavy"), F.struct("items", "user_id"))))["user_id"]
    items = stored(bought.groupBy("item_id").agg(F.count("*").alias("buyers"), heavy_buyers.alias("heavy")), "items-by-buyers")

    order = [F.desc("similarity"), "related_item_id"]
    known = stored(_first(_by_ordinary_buyers(bought, items), "item_id", order, k), "related-by-ordinary-buyers")
    both = known.select(*_RESULT).unionByName(_by_heavy_buyers(items, known, k))
    return _best_known(both, "item_id", k).select("item_id", "rank", *_RESULT[1:])
