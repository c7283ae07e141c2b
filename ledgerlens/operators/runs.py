"""Runs: events of one owner that follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import micros

# A slot of time is so many times as long as the longest pause in a run.
SLOT_RUNS = 24


def mark_runs(events: DataFrame, owner: str, time: str, ties: Sequence[str], minutes: int = 60) -> DataFrame:
    """Add ``before`` (the event before in the same run, or null) and ``run_start`` to every event.

    An event belongs to its owner's run if it comes at most ``minutes`` after the
    one before. Events are ordered by time, then by ``ties``, which must tell
    events at one instant apart.

    Events are sorted within slots of time only, so an owner with very many events
    is spread over many tasks. Events late in a slot are also copied to the next one,
    which they can connect to, and only slots that end with such events need a
    summary row to hand on the start of their last run.
    """
    near, width = minutes * 60_000_000, minutes * 60_000_000 * SLOT_RUNS
    slot = F.floor(micros(time) / width)
    late = (slot + 1) * width - micros(time) <= near
    inside = Window.partitionBy(owner, "slot").orderBy(time, *ties)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.where(F.col(owner).isNotNull() & F.col(time).isNotNull())
    own = F.array(F.struct(slot.alias("slot"), F.lit(True).alias("own")))
    copied = F.array(F.struct(slot.alias("slot"), F.lit(True).alias("own")), F.struct((slot + 1).alias("slot"), F.lit(False).alias("own")))
    rows = (known.select("*", F.inline(F.when(late, copied).otherwise(own)))
            .withColumn("before", F.lag(F.struct(time, *ties)).over(inside)).where("own").drop("own"))
    close = micros(time) - micros(F.col("before")[time]) <= near
    rows = rows.withColumn("before", F.when(close, F.col("before")))
    opening = F.when(F.col("before").isNull(), F.col(time))
    past = Window.partitionBy(owner).orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (rows.groupBy(owner, "slot").agg(F.max(opening).alias("opened"), F.max(late).alias("late")).where("late")
               .select(owner, (F.col("slot") + 1).alias("slot"), F.max("opened").over(past).alias("carried")))
    return (rows.withColumn("run_start", F.max(opening).over(upto)).join(carried, [owner, "slot"], "left")
            .withColumn("run_start", F.coalesce("run_start", "carried")).drop("carried", "slot"))
