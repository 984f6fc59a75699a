"""Reply chains: how far interactions follow one another, by pointer doubling.

Each interaction points to the one it follows.  In every round it takes over the pointer of the one
it points to, so the distance covered doubles, and a chain of 100,000 interactions needs 17 rounds.
Those that lead into a circle never arrive.  As long as others are on their way, some arrive in each
round; the first round in which none does is the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.session import materialize


def reply_depths(replies: DataFrame) -> DataFrame:
    """(id, start, course, depth) of every interaction whose links lead to a start; a start has depth 1.

    ``replies`` has unique rows (id, previous, course); ``previous`` may be NULL or name no row, which makes a
    start.  ``course`` is that of the start.
    """
    known = replies.select(F.col("id").alias("previous"), F.lit(True).alias("there"))
    rows = replies.join(known, "previous", "left")
    state = rows.select(
        "id",
        F.when(F.col("there"), F.col("previous")).otherwise(F.col("id")).alias("start"),
        F.when(F.col("there").isNull(), F.col("course")).alias("course"),
        F.when(F.col("there"), 1).otherwise(0).cast("bigint").alias("steps"),
        F.col("there").isNull().alias("arrived"),
    )
    under_way = F.count_if(~F.col("arrived"))
    state, seen = materialize(state, "reply-links", left=under_way)
    while seen["left"]:
        ahead = state.select(F.col("id").alias("start"), F.col("start").alias("next"), F.col("course").alias("next_course"), F.col("steps").alias("more"), F.col("arrived").alias("next_arrived"))
        moved = state.filter("not arrived").join(ahead, "start").select(
            "id", F.col("next").alias("start"), F.col("next_course").alias("course"), (F.col("steps") + F.col("more")).alias("steps"), F.col("next_arrived").alias("arrived")
        )
        before = seen["left"]
        state, seen = materialize(state.filter("arrived").unionByName(moved), "reply-links", left=under_way)
        if seen["left"] == before:
            break
    return state.filter("arrived").select("id", "start", "course", (F.col("steps") + 1).alias("depth"))


def chain_lengths(replies: DataFrame) -> DataFrame:
    """(graph_id, length, chains): how many chains of each length start in each course.

    A chain ends with an interaction that none follows; chains that start without a course are left out.
    """
    followed = replies.select(F.col("previous").alias("id")).filter("id is not null").distinct()
    ends = reply_depths(replies).join(followed, "id", "left_anti").filter("course is not null")
    return ends.groupBy(F.col("course").alias("graph_id"), F.col("depth").alias("length")).agg(F.count(F.lit(1)).alias("chains"))
