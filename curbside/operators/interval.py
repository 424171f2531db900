"""Interval join: events inside time windows of the same key.

A window is ``[start, end]`` with both bounds included, or ``[start, open)``
when its end is NULL.  Joined only on the key with the range as a residual
condition, Spark compares every window with every event of the key, which is
quadratic for a busy key.  Here both sides are bucketed by time first and the
equi join runs on (key, level, bucket), so a busy key is spread over its
buckets.

Buckets come in levels: six hours wide at level 0 by default, and ``FANOUT``
times wider at each further level.  A window is covered by the widest buckets
that fit into it and narrower ones at both edges; the pieces do not overlap.
An event is in one bucket per level, so it meets each window that holds it
exactly once.  A window therefore takes at most ``2 * FANOUT`` buckets a level
however long it is, and the levels grow with the logarithm of the time the
events span: two for a year's worth, five when one event is dated 9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 6 * 3_600
FANOUT = 64


def _bucket_of(col: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(col) / F.lit(width_us)).cast("long")


def _bucket_range(events: DataFrame, time_col: str, width_us: int) -> tuple[int, int]:
    """The first and last level-0 bucket holding an event (one aggregate)."""
    bucket = _bucket_of(F.col(time_col), width_us)
    row = events.agg(F.min(bucket).alias("first"), F.max(bucket).alias("last")).first()
    return (0, -1) if row["first"] is None else (row["first"], row["last"])


def _level_count(first: int, last: int) -> int:
    levels = 1
    while FANOUT ** levels <= last - first + 1:
        levels += 1
    return levels


def _buckets(level: int, start: Column, stop: Column) -> Column:
    """Array of (level, bucket) for the buckets from ``start`` up to before ``stop``."""
    numbers = F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket")))


def bucketed_windows(windows: DataFrame, start: str, end: str, first: int, last: int,
                     width_us: int) -> DataFrame:
    """One row per window and covering bucket, in column ``_iv_bucket``.

    Windows are cut to the buckets ``first`` to ``last``, outside which there
    are no events.  Those with a NULL start hold nothing and are dropped, as
    are those whose end is before their start.
    """
    # An open window's NULL end is skipped by least(), which leaves ``last``.
    cut = (windows.where(F.col(start).isNotNull())
                  .withColumn("_iv_from", F.greatest(_bucket_of(F.col(start), width_us), F.lit(first)))
                  .withColumn("_iv_to", F.least(_bucket_of(F.col(end), width_us), F.lit(last)) + 1))
    levels = _level_count(first, last)
    pieces = []
    for level in range(levels):
        # Whole buckets of this level inside the window, and the part of them
        # that the next level covers.
        lo, hi = _whole_buckets(level)
        if level == levels - 1:
            pieces.append(_buckets(level, lo, hi))
            continue
        wider_lo, wider_hi = _whole_buckets(level + 1)
        covered = wider_lo < wider_hi
        pieces.append(_buckets(level, lo, F.when(covered, wider_lo * FANOUT).otherwise(hi)))
        pieces.append(_buckets(level, F.when(covered, wider_hi * FANOUT).otherwise(hi), hi))
    return (cut.withColumn("_iv_bucket", F.explode(F.concat(*pieces)))
               .drop("_iv_from", "_iv_to"))


def _whole_buckets(level: int) -> tuple[Column, Column]:
    width = F.lit(FANOUT ** level)
    return (F.ceil(F.col("_iv_from") / width).cast("long"),
            F.floor(F.col("_iv_to") / width).cast("long"))


def events_in_windows(windows: DataFrame, events: DataFrame, key: str,
                      win_start: str, win_end: str, ev_start: str, ev_end: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      events_key: str | None = None) -> DataFrame:
    """All (window, event) pairs of the same non-NULL key where the event
    lies in the window.

    Closed window (end not NULL): ``start <= ev_start <= end`` and
    ``start <= ev_end <= end``; nothing requires ``ev_start <= ev_end``.
    Open window (end NULL): ``ev_start >= start``; the event's end is ignored.
    Any comparison with NULL fails.  The window side keeps ``key``; the
    events side's key column (``events_key``, default the same name) is
    dropped from the output.  ``bucket_seconds`` is the width of the
    narrowest buckets.
    """
    width_us = int(bucket_seconds) * 1_000_000
    keyed = (events.withColumnRenamed(events_key or key, "_iv_key")
                   .where(F.col("_iv_key").isNotNull() & F.col(ev_start).isNotNull()))
    first, last = _bucket_range(keyed, ev_start, width_us)
    fine = _bucket_of(F.col(ev_start), width_us)
    per_level = [F.struct(F.lit(level).alias("level"),
                          F.floor(fine / F.lit(FANOUT ** level)).cast("long").alias("bucket"))
                 for level in range(_level_count(first, last))]
    ev = keyed.withColumn("_iv_event_bucket", F.explode(F.array(*per_level)))
    win = bucketed_windows(windows.where(F.col(key).isNotNull()), win_start, win_end,
                           first, last, width_us)

    s, e = F.col(win_start), F.col(win_end)
    es, ee = F.col(ev_start), F.col(ev_end)
    inside = (es >= s) & (e.isNull() | ((es <= e) & (ee >= s) & (ee <= e)))
    return (win.join(ev, (win[key] == ev["_iv_key"])
                     & (win["_iv_bucket"] == ev["_iv_event_bucket"]), "inner")
               .where(inside)
               .drop("_iv_bucket", "_iv_event_bucket", "_iv_key"))
