"""Spelling corrections: the better-known keyword that a searcher probably meant.

Keywords at an edit distance of at most two are found without comparing all with
all. Two such words become equal when at most two characters are deleted from
each, so short words meet at the hashes of what deletions leave of them. Long
words have too many deletions. But cut into three parts, one part of the first
word stands unchanged in the second, at most two places off; long words meet at
those parts. What meets is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

MOST_EDITS = 2
SHORT = 24  # characters up to which a keyword is looked up by deletions


def _without_one(word: Column) -> Column:
    """What is left of a word without each of its characters."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def deletions(word: Column, twice: Column) -> Column:
    """Hashes of the word, of what one deletion leaves and, where ``twice`` holds, of what two leave."""
    once = _without_one(word)
    both = F.when(twice, F.array_distinct(F.flatten(F.transform(F.array_distinct(once), _without_one)))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.transform(F.concat(F.array(word), once, both), lambda left: F.xxhash64(left)))


def _parts(words: DataFrame, word: str, lengths: Column, shifts: Column) -> DataFrame:
    """Add ``key`` for each third of words of the given lengths, cut from ``word`` at each shift."""
    cut = words.withColumn("cut_length", F.explode(lengths)).withColumn("part", F.explode(F.array(*map(F.lit, range(3))))).withColumn("shift", F.explode(shifts))
    third = F.floor(F.col("cut_length") / 3).cast("int")
    start = F.col("part") * third + F.col("shift")
    size = F.when(F.col("part") < 2, third).otherwise(F.col("cut_length") - 2 * third)
    inside = cut.where((start >= 0) & (start + size <= F.length(word)))
    return inside.withColumn("key", F.xxhash64("cut_length", "part", F.substring(F.col(word), start + 1, size))).drop("cut_length", "part", "shift")


def keyword_corrections(totals: DataFrame) -> DataFrame:
    """``keyword, suggestion, distance, actors, suggestion_actors`` from ``keyword, total`` (distinct actors).

    A suggestion has more actors, at most two edits, and fewer than a third of
    the keyword's length. The one with the most actors counts, then the nearest,
    then the first by name. Keywords without one are left out.
    """
    words = stored(totals.select("keyword", F.col("total").alias("actors"), F.length("keyword").alias("size")), "keyword_totals")
    known = words.select(F.col("keyword").alias("suggestion"), F.col("actors").alias("suggestion_actors"), "size")
    asked = words.withColumn("edits", F.least(F.lit(MOST_EDITS), F.floor((F.col("size") - 1) / 3))).where("edits > 0")

    own = asked.where(F.col("size") <= SHORT).select("keyword", "actors", "edits", F.explode(deletions(F.col("keyword"), F.col("edits") == 2)).alias("key"))
    near = known.where(F.col("size") <= SHORT + MOST_EDITS).select("suggestion", "suggestion_actors",
                                                                  F.explode(deletions(F.col("suggestion"), F.col("size") > 2 * MOST_EDITS)).alias("key"))
    moves = F.array(*map(F.lit, range(-MOST_EDITS, MOST_EDITS + 1)))
    long_own = _parts(asked.where(F.col("size") > SHORT), "keyword", F.transform(moves, lambda m: F.col("size") + m), moves)
    long_near = _parts(known.where(F.col("size") > SHORT - MOST_EDITS), "suggestion", F.array("size"), F.array(F.lit(0)))
    met = own.join(near, "key").unionByName(long_own.drop("size").join(long_near.drop("size"), "key")).where("suggestion_actors > actors")
    measured = met.withColumn("distance", F.levenshtein("keyword", "suggestion", MOST_EDITS)).where("distance between 1 and edits")
    best = measured.groupBy("keyword", "actors").agg(F.min(F.struct((-F.col("suggestion_actors")).alias("fewer"), "distance", "suggestion")).alias("best"))
    return best.select("keyword", "best.suggestion", "best.distance", "actors", (-F.col("best.fewer")).alias("suggestion_actors"))
