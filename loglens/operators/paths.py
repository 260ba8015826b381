"""In which order actors come to their keywords."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import stored


def search_paths(searches: DataFrame, one_in: int = 1000) -> DataFrame:
    """``path, actors``: series of two or more keywords that at least two actors, and one in ``one_in``, come to in that order.

    ``searches`` has ``actor, keyword, at``. Only an actor's first search of a
    keyword counts, and each must be later than the one before; others may lie
    between. Paths are grown one keyword at a time from those that enough actors
    follow, as no longer path can have more followers than its beginning. Rare
    keywords go first, which also bounds what an actor who searches for
    everything adds.
    """
    firsts = stored(searches.groupBy("actor", "keyword").agg(F.min("at").alias("at")), "first_searches")
    everyone = firsts.agg(F.count_distinct("actor")).first()[0]
    enough = (F.col("actors") >= 2) & (F.col("actors") * one_in >= everyone)
    common = firsts.groupBy("keyword").agg(F.count("*").alias("actors")).where(enough)
    steps = stored(firsts.join(common, "keyword", "left_semi"), "common_searches")
    later = steps.select("actor", "keyword", F.col("at").alias("next_at"))
    followed, found = steps.select("actor", F.col("keyword").alias("path"), "at"), []
    while True:
        longer = stored(followed.join(later, "actor").where("next_at > at").select(
            "actor", F.concat_ws(" ", "path", "keyword").alias("path"), F.col("next_at").alias("at")), "longer_paths")
        shared = stored(longer.groupBy("path").agg(F.count("*").alias("actors")).where(enough), "search_paths")
        found.append(shared)
        if shared.isEmpty():
            return reduce(DataFrame.unionByName, found)
        followed = longer.join(shared, "path", "left_semi")
