"""Games that the same users pay in."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key
from paylens.sources.scratch import stored


def games_paid_together(current: DataFrame, min_share: float = 0.0001, min_users: int = 2) -> DataFrame:
    """Sets of two or more games in which at least ``min_users`` users, and at least
    ``min_share`` of all, pay in every game, with their lift over chance.

    Only users of several games can support a set, so the search for frequent sets
    leaves out the others, who are nearly all.
    """
    games = current.select("user_id", game_key("game_name").alias("game")).dropna().distinct()
    baskets = stored(games.groupBy("user_id").agg(F.collect_set("game").alias("items")), "user-games")
    users = baskets.count()
    several = baskets.filter(F.size("items") > 1)
    needed, candidates = max(min_users, ceil(min_share * users)), several.count()
    if candidates < needed:
        return current.sparkSession.createDataFrame([], "games array<string>, users long, lift double")
    # Half a user less than needed, so that rounding can't lose a set.
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / candidates).fit(several).freqItemsets
    sets = found.filter((F.size("items") > 1) & (F.col("freq") >= needed))
    sets = stored(sets.select(F.array_sort("items").alias("games"), F.col("freq").alias("users")), "game-sets")
    payers = baskets.select(F.explode("items").alias("game")).groupBy("game").agg(F.count("*").alias("payers"))
    chance = (
        sets.select("games", "users", F.explode("games").alias("game"))
        .join(payers, "game")
        .groupBy("games", "users")
        .agg(F.product(F.col("payers") / users).alias("chance"))
    )
    return chance.select("games", "users", (F.col("users") / users / F.col("chance")).alias("lift"))
