"""Risk scores as they stood when each self-report came in, before later data arrived.

Every self-report has its own cut-off: only records and reports that had arrived by then
count, also for the earlier days in its baselines and loads.

1. A record matters to a subject's reports from the first cut-off after its arrival on. That
   cut-off is looked up by subject and arrival day, so a subject with very many records is
   spread over its days, and the records are summed up per day and cut-off right away.
2. Within a subject's day-level history, each report picks the latest rows that were known at
   its cut-off, as many as the longest frame holds.
3. These rows get features and scores by the same functions as any subject's history.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import ACUTE_LOAD_ROWS, BASELINE_ROWS, CHRONIC_LOAD_ROWS, DAILY_TYPES, SLEEP_WINDOW
from vitalflow.operators import daily, features, rolling, scoring

FRAME_ROWS = max(BASELINE_ROWS, SLEEP_WINDOW, ACUTE_LOAD_ROWS, CHRONIC_LOAD_ROWS)


def cutoffs_by_day(reports: DataFrame, first: dt.date) -> DataFrame:
    """Per subject and day from ``first`` to the last report: the cut-offs of that day, and the first one after it.

    Only days with reports are put in order. Each then gives a row for itself and for the days
    since the report day before it, so no task sorts the days of many subjects' whole calendars.
    """
    per_day = (reports.where("submitted_at is not null").groupBy("subject_id", F.to_date("submitted_at").alias("day"))
               .agg(F.sort_array(F.collect_set("submitted_at")).alias("cutoffs")))
    in_order = rolling.subject_window("day")
    spans = per_day.select("subject_id", "day", "cutoffs", F.lead(F.col("cutoffs")[0]).over(in_order).alias("later"),
                           F.coalesce(F.date_add(F.lag("day").over(in_order), 1), F.lit(first)).alias("start"))
    own = F.col("arrival_day") == F.col("day")
    return (spans.withColumn("arrival_day", F.explode(F.sequence("start", "day")))
            .select("subject_id", "arrival_day", F.when(own, F.col("cutoffs")).alias("cutoffs"),
                    F.when(own, F.col("later")).otherwise(F.col("cutoffs")[0]).alias("next")))


def partials_by_cutoff(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Daily partial sums of the records that became known between one cut-off (``since``) and the one before."""
    earliest = reports.agg(F.min(F.to_date("submitted_at"))).first()[0] or dt.date(1970, 1, 2)
    first = earliest - dt.timedelta(days=1)  # stands for every day before anyone's first report
    arrived = F.greatest(F.to_date("ingested_at"), F.lit(first))
    since = F.coalesce(F.array_min(F.filter("cutoffs", lambda c: c >= F.col("ingested_at"))), F.col("next"))
    timed = (records.where(F.col("type").isin(*DAILY_TYPES)).withColumn("arrival_day", arrived)
             .join(cutoffs_by_day(reports, first), ["subject_id", "arrival_day"])
             .withColumn("since", since).where("since is not null"))
    return daily.daily_partials(timed, by=("since",))


def _micros(times: pd.Series) -> list[float]:
    """Times as numbers; a missing one is neither before nor after any other."""
    times = times.to_numpy().astype("datetime64[us]")
    return np.where(np.isnat(times), np.nan, times.astype("int64")).tolist()


def _known_rows(reports: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """The rows that one subject's reports saw, the latest ``FRAME_ROWS`` each; ``frame`` numbers the reports."""
    sums = daily.PARTIAL_COLUMNS
    days = days.sort_values(["date", "since"])
    dates, since = days["date"].tolist(), _micros(days["since"])
    totals = days[sums].fillna(0).to_numpy(dtype=float)
    history, first = {}, 0  # each day's first and last place in ``since`` and ``totals``
    for last in range(1, len(dates) + 1):
        if last == len(dates) or dates[last] != dates[first]:
            totals[first:last] = totals[first:last].cumsum(axis=0)
            history[dates[first]] = first, last
            first = last
    reports = reports.sort_values(["date", "entry_id"], ignore_index=True)
    dates, arrived = reports["date"].tolist(), _micros(reports["submitted_at"])
    frames, places, values = [], [], []
    for own, cutoff in enumerate(arrived):
        size = 0
        for row in range(own, -1, -1):
            first, last = history.get(dates[row], (0, 0))
            known = bisect_right(since, cutoff, first, last) if arrived[row] <= cutoff else first
            if known > first:
                frames.append(own)
                places.append(row)
                values.append(known - 1)
                size += 1
            elif row == own:
                break
            if size == FRAME_ROWS:
                break
    out = reports.loc[places, ["subject_id", "date", "entry_id", "fatigue", "soreness"]].reset_index(drop=True)
    out["frame"], out["own"] = frames, np.equal(frames, places)
    out[sums] = totals[np.array(values, dtype=int)]
    return out


def known_scores(records: DataFrame, reports: DataFrame) -> DataFrame:
    """``(subject_id, date, entry_id, known_score, known_level)`` of every dated report whose day had a daily row by then."""
    reports = reports.where("date is not null").select("subject_id", "date", "entry_id", "fatigue", "soreness", "submitted_at")
    schema = ("subject_id bigint, date date, entry_id bigint, fatigue double, soreness double, frame int, own boolean, "
              + ", ".join(f"{c} double" for c in daily.PARTIAL_COLUMNS))
    rows = (reports.groupBy("subject_id").cogroup(partials_by_cutoff(records, reports).groupBy("subject_id"))
            .applyInPandas(_known_rows, schema))
    # Each report's frame is scored as if it were one subject's whole history.
    frames = rows.select(F.struct("subject_id", "frame").alias("subject_id"), "date", "entry_id", "fatigue", "soreness",
                         "own", *daily.metrics_of_partials())
    scored = scoring.add_risk_score(features.add_all_features(frames)).where("own")
    return scored.select("subject_id.subject_id", "date", "entry_id", F.col("risk_score").alias("known_score"),
                         F.col("risk_level").alias("known_level"))
