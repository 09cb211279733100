"""How many declarations each customs post will have to handle in the coming months.

All posts share the season, the growth and the working week; each has its own share of
the trade.  Recent months are still incomplete, as some declarations arrive late, so
their counts are first raised by what usually arrives after such a time.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12
MONTHS_AHEAD = 6


def month_number(day: dt.date) -> int:
    return day.year * YEAR + day.month - 1


def first_day(month: int) -> dt.date:
    return dt.date(month // YEAR, month % YEAR + 1, 1)


def _weekdays(month: int) -> list[int]:
    days = (first_day(month + 1) - first_day(month)).days
    return [(first_day(month).weekday() + i) % 7 for i in range(days)]


def expected_totals(counts: Iterable[tuple[int, int, int, int]], cutoff: int, ahead: int = MONTHS_AHEAD) -> Mapping[int, float]:
    """Expected declarations of all posts in each of the months from ``cutoff`` on.

    ``counts`` are (month, weekday, months until arrival, declarations), all from before the
    cut-off.  The result is zero without any.
    """
    by_month, by_weekday, by_delay = Counter(), Counter(), Counter()
    for month, weekday, delay, n in counts:
        by_month[month] += n
        by_weekday[weekday] += n
        if month <= cutoff - YEAR:
            by_delay[delay] += n
    if not by_month:
        return dict.fromkeys(range(cutoff, cutoff + ahead), 0.0)
    past = range(min(by_month), cutoff)
    days = Counter(day for month in past for day in _weekdays(month))

    def work(month: int) -> float:
        return sum(by_weekday[day] / days[day] for day in _weekdays(month) if days[day])

    def arrived(month: int) -> float:
        share = sum(n for delay, n in by_delay.items() if delay < cutoff - month)
        return share / by_delay.total() if share else 1.0

    level = {month: by_month[month] / work(month) / arrived(month) if work(month) else 0.0 for month in past}
    growth = 1.0
    if len(past) >= 2 * YEAR:
        last, before = (sum(level[cutoff - i - skip] for i in range(1, YEAR + 1)) for skip in (0, YEAR))
        growth = last / before if last and before else 1.0
    expected = {}
    for month in range(cutoff, cutoff + ahead):
        same = [level[m] * growth ** ((month - m) // YEAR) for m in past if (month - m) % YEAR == 0]
        expected[month] = work(month) * (sum(same) / len(same) if same else sum(level.values()) / len(level))
    return expected


def post_workload_forecast(past: DataFrame, posts: DataFrame, cutoff: dt.date) -> DataFrame:
    """``expected_declarations`` per post and month, learnt from the declarations in ``past``.

    The counts that reach the driver have one row per month, weekday and delay in months.
    """
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    number = F.year(day) * YEAR + F.month(day) - 1
    delay = F.year("created_at") * YEAR + F.month("created_at") - 1 - number
    counts = past.groupBy(number.alias("month"), F.weekday(day).alias("weekday"), delay.alias("delay")).count().collect()
    handled = past.groupBy("customs_post_key").count()
    share = F.coalesce(F.col("count") / F.lit(max(sum(n for *_, n in counts), 1)), F.lit(0.0))
    months = F.map_from_arrays(*[F.array(*[F.lit(v) for v in values]) for values in zip(*[
        (first_day(month), total) for month, total in expected_totals(counts, month_number(cutoff)).items()])])
    return posts.select("customs_post_key").join(handled, "customs_post_key", "left").select(
        "customs_post_key", share.alias("share"), F.explode(months).alias("month", "total")).select(
        "customs_post_key", "month", (F.col("share") * F.col("total")).alias("expected_declarations"))


def summed_error(forecast: DataFrame, actual: DataFrame) -> float | None:
    """Absolute differences between expected and actual counts, as a share of the actual ones."""
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    counts = actual.groupBy("customs_post_key", month.alias("month")).count()
    off, total = forecast.join(counts, ["customs_post_key", "month"], "left").select(
        "expected_declarations", F.coalesce("count", F.lit(0)).alias("n")).agg(
        F.sum(F.abs(F.col("expected_declarations") - F.col("n"))), F.sum("n")).first()
    return off / total if total else None
