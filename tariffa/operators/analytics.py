"""Analytical queries: risky importers, trade corridors, seasonality, commodity trends.

All of them read raw declarations (each once).  Windows only ever run over
aggregated rows -- corridors, months or chapter-months -- never over fact rows.
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.measures import SQL_ON_CALENDAR as _CAL
from ..functions.measures import SQL_UNIQUE_FACT as _FACT
from ..functions.measures import sql_mean_rounded as _mean
from ..functions.measures import sql_round_ratio as _r
from ..schemas import CALENDAR_END, CALENDAR_START
from ..sources.calendar import _as_date, month_name, on_calendar

TOP_RISK_COLUMNS = (
    "importer_id", "importer_name", "importer_country", "total_declarations",
    "total_declared_value", "avg_risk_score", "max_risk_score", "flagged_count",
    "flagged_pct", "distinct_commodities", "distinct_routes", "risk_levels_seen",
)

CORRIDOR_COLUMNS = (
    "corridor", "origin_country_name", "dest_country_name", "transport_mode",
    "total_declarations", "distinct_importers", "total_declared_value",
    "total_weight_kg", "total_duty_collected", "avg_risk_score", "flagged_count",
    "flagged_pct", "value_rank", "risk_rank", "risk_category",
)

RISK_CATEGORIES = ("HIGH RISK", "ELEVATED", "MODERATE", "LOW RISK")


def months_before(day: dt.date, months: int) -> dt.date:
    """``day`` minus ``months`` calendar months, the day clamped to the month's end."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    last = _cal.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def _date_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _in_range(day: dt.date, start, end) -> bool:
    return _as_date(start) <= day <= _as_date(end)


# ---------------------------------------------------------------------------
# Top risk importers
# ---------------------------------------------------------------------------


def importer_level_partials(fact: DataFrame) -> DataFrame:
    """Fact rows combined per (importer, commodity, route, risk level).

    The ranking groups by importer text, which several keys may share, and
    needs distinct commodity and route counts, so it cannot aggregate by key
    alone.  Combining rows to this grain first keeps everything exact while a
    hot importer shrinks to at most one row per distinct combination before
    the importer join.
    """
    return (
        fact.groupBy("importer_key", "commodity_key", "route_key", "risk_level")
        .agg(
            M.rows().alias("n"),
            F.sum("declared_value").alias("sum_value"),
            F.sum("risk_score").alias("sum_risk"),
            F.count("risk_score").alias("n_risk"),
            F.max("risk_score").alias("max_risk"),
            M.flagged().alias("flagged"),
        )
    )


def rank_importers(partials: DataFrame, importers: DataFrame, min_declarations: int) -> DataFrame:
    """Group importer partials by importer text and compute the ranking measures."""
    dim = importers.select(
        "importer_key", "importer_id", "importer_name",
        F.col("country_name").alias("importer_country"),
    )
    mean = F.try_divide(F.sum("sum_risk"), F.sum("n_risk").cast("decimal(20,0)"))
    grouped = (
        partials.join(dim, "importer_key")
        .groupBy("importer_id", "importer_name", "importer_country")
        .agg(
            F.sum("n").alias("total_declarations"),
            F.sum("sum_value").cast("decimal(25,2)").alias("total_declared_value"),
            F.round(mean, 2).cast("decimal(5,2)").alias("avg_risk_score"),
            F.max("max_risk").alias("max_risk_score"),
            F.sum("flagged").alias("flagged_count"),
            M.ratio_percent(F.sum("flagged"), F.sum("n"), 1, "decimal(4,1)").alias("flagged_pct"),
            F.count_distinct("commodity_key").alias("distinct_commodities"),
            F.count_distinct("route_key").alias("distinct_routes"),
            F.array_join(F.array_sort(F.collect_set("risk_level")), ", ").alias("risk_levels_seen"),
        )
        .filter(F.col("total_declarations") >= min_declarations)
    )
    return grouped


def top_risk_order() -> tuple[Column, ...]:
    """Ranking order: rounded mean risk, then value, descending; then the importer text."""
    return (
        F.col("avg_risk_score").desc_nulls_first(),
        F.col("total_declared_value").desc_nulls_first(),
        F.col("importer_id").asc_nulls_last(),
        F.col("importer_name").asc_nulls_last(),
        F.col("importer_country").asc_nulls_last(),
    )


def top_risk_importers(
    fact: DataFrame,
    importers: DataFrame,
    as_of=None,
    months: int = 12,
    min_declarations: int = 5,
    limit: int = 25,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
) -> DataFrame:
    """Importers active since ``as_of`` minus ``months``, ranked by rounded mean risk.

    The cut-off is looked up in the calendar: when that day lies outside it the
    result is empty.  There is no upper date bound.  ``as_of`` defaults to today.
    """
    day = _as_date(as_of) if as_of is not None else dt.date.today()
    cutoff = months_before(day, months)
    if _in_range(cutoff, calendar_start, calendar_end):
        recent = fact.filter(F.col("date_key") >= _date_key(cutoff))
    else:
        recent = fact.filter(F.lit(False))
    ranked = rank_importers(importer_level_partials(recent), importers, min_declarations)
    return ranked.orderBy(*top_risk_order()).limit(limit).select(*TOP_RISK_COLUMNS)


def month_ends(start, end) -> list[dt.date]:
    """The last day of every month from ``start``'s month to ``end``'s month."""
    s, e = _as_date(start), _as_date(end)
    out = []
    y, m = s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(dt.date(y, m, _cal.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def top_risk_importers_monthly(
    fact: DataFrame,
    importers: DataFrame,
    months: int = 12,
    min_declarations: int = 5,
    limit: int = 25,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
    raw: DataFrame | None = None,
) -> DataFrame:
    """The top-importer list as of every month end of the calendar, in one job.

    Cut-offs grow with the month end, so a row counts for a prefix of the
    month ends: those up to bucket ``j``, the last one whose cut-off is at or
    before the row's day.  Everything is therefore reduced to (importer, j)
    rows before any fan-out:

    * sums, counts and maxima per (importer, j);
    * a commodity, route or risk level is "seen" as of month end ``a`` exactly
      when its latest bucket for the importer is at least ``a``, so distinct
      counts are counts of latest buckets per (importer, j).

    Each (importer, j) row is then fanned out to the month ends ``a <= j`` and
    summed -- at most 24 x 24 small rows per importer, whatever the fact's
    size or skew.  The list is cut with a window partitioned by month end.
    """
    ends = [
        d for d in month_ends(calendar_start, calendar_end)
        if _in_range(months_before(d, months), calendar_start, calendar_end)
    ]
    if not ends:
        return _empty_monthly(fact, importers)
    cutoffs = [_date_key(months_before(d, months)) for d in ends]
    bucket = F.size(F.filter(F.array(*[F.lit(k) for k in cutoffs]), lambda c: c <= F.col("date_key"))) - 1
    dim = importers.select(
        "importer_key", "importer_id", "importer_name",
        F.col("country_name").alias("importer_country"),
    )
    group = ["importer_id", "importer_name", "importer_country"]

    def bucketed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("date_key") >= cutoffs[0]).withColumn("j", bucket)

    per_bucket = (
        bucketed(fact)
        .groupBy("importer_key", "j")
        .agg(
            M.rows().alias("n"),
            F.sum("declared_value").alias("sum_value"),
            F.sum("risk_score").alias("sum_risk"),
            F.count("risk_score").alias("n_risk"),
            F.max("risk_score").alias("max_risk"),
            M.flagged().alias("flagged"),
        )
        .join(dim, "importer_key")
        .groupBy(*group, "j")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sum_value").alias("sum_value"),
            F.sum("sum_risk").alias("sum_risk"),
            F.sum("n_risk").alias("n_risk"),
            F.max("max_risk").alias("max_risk"),
            F.sum("flagged").alias("flagged"),
        )
    )
    # Latest buckets are maxima, which repeated copies do not change, so they may
    # read the raw rows and skip the deduplication shuffle.
    seen_rows = bucketed(raw if raw is not None else fact)

    def latest(col: str) -> DataFrame:
        per_key = seen_rows.filter(F.col(col).isNotNull()).groupBy("importer_key", col).agg(F.max("j").alias("j"))
        return per_key.join(dim, "importer_key").groupBy(*group, col).agg(F.max("j").alias("j"))

    commodities = latest("commodity_key").groupBy(*group, "j").agg(F.count(F.lit(1)).alias("new_commodities"))
    routes = latest("route_key").groupBy(*group, "j").agg(F.count(F.lit(1)).alias("new_routes"))
    levels = latest("risk_level").groupBy(*group, "j").agg(F.collect_list("risk_level").alias("new_levels"))
    keys = [*group, "j"]
    combined = (
        per_bucket.join(commodities, keys, "left").join(routes, keys, "left").join(levels, keys, "left")
    )
    fanned = combined.select("*", F.explode(F.sequence(F.lit(0), F.col("j"))).alias("a"))
    mean = F.try_divide(F.sum("sum_risk"), F.sum("n_risk").cast("decimal(20,0)"))
    grouped = (
        fanned.groupBy(*group, "a")
        .agg(
            F.sum("n").alias("total_declarations"),
            F.sum("sum_value").cast("decimal(25,2)").alias("total_declared_value"),
            F.round(mean, 2).cast("decimal(5,2)").alias("avg_risk_score"),
            F.max("max_risk").alias("max_risk_score"),
            F.sum("flagged").alias("flagged_count"),
            M.ratio_percent(F.sum("flagged"), F.sum("n"), 1, "decimal(4,1)").alias("flagged_pct"),
            F.coalesce(F.sum("new_commodities"), F.lit(0)).cast("bigint").alias("distinct_commodities"),
            F.coalesce(F.sum("new_routes"), F.lit(0)).cast("bigint").alias("distinct_routes"),
            F.array_join(
                F.array_sort(F.flatten(F.collect_list(F.coalesce("new_levels", F.array().cast("array<string>"))))),
                ", ",
            ).alias("risk_levels_seen"),
        )
        .filter(F.col("total_declarations") >= min_declarations)
        .withColumn("as_of", F.element_at(F.array(*[F.lit(d) for d in ends]), F.col("a") + 1))
    )
    w = Window.partitionBy("as_of").orderBy(*top_risk_order())
    return (
        grouped.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= limit)
        .select("as_of", "position", *TOP_RISK_COLUMNS)
        .orderBy("as_of", "position")
    )


def _empty_monthly(fact: DataFrame, importers: DataFrame) -> DataFrame:
    base = top_risk_importers(fact, importers, as_of="1900-01-01")
    return base.select(
        F.lit(None).cast("date").alias("as_of"), F.lit(None).cast("int").alias("position"), "*"
    ).filter(F.lit(False))


# ---------------------------------------------------------------------------
# Trade corridors
# ---------------------------------------------------------------------------


def corridor_stats(fact: DataFrame, routes: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per corridor (both countries and mode; ports merge) and any extra keys."""
    dim = routes.select(
        "route_key", "origin_country_code", "origin_country_name",
        "dest_country_code", "dest_country_name", "transport_mode",
    )
    keys = [
        *extra_keys, "origin_country_code", "origin_country_name",
        "dest_country_code", "dest_country_name", "transport_mode",
    ]
    return (
        fact.join(dim, "route_key")
        .groupBy(*keys)
        .agg(
            M.rows().alias("total_declarations"),
            M.distinct("importer_key").alias("distinct_importers"),
            F.sum("declared_value").alias("total_declared_value"),
            F.sum("weight_kg").alias("total_weight_kg"),
            F.sum("duty_amount").alias("total_duty_collected"),
            M.mean_rounded("risk_score", 2, "decimal(5,2)").alias("avg_risk_score"),
            M.flagged().alias("flagged_count"),
            M.flagged_percent(1, "decimal(4,1)").alias("flagged_pct"),
        )
        .withColumn(
            "corridor",
            F.concat(F.col("origin_country_code"), F.lit(" → "), F.col("dest_country_code")),
        )
    )


def rank_corridors(stats: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Value and risk ranks and risk quartiles, within ``partition``.

    The windows see one row per corridor (bounded by the route dimension), so
    an unpartitioned window here is small.
    """
    def win(*order: Column) -> Window:
        w = Window.orderBy(*order)
        return Window.partitionBy(*partition).orderBy(*order) if partition else w

    risk_desc = F.col("avg_risk_score").desc_nulls_first()
    quartile = F.ntile(4).over(
        win(risk_desc, "corridor", "origin_country_name", "dest_country_name", "transport_mode")
    )
    category = F.element_at(F.array(*[F.lit(c) for c in RISK_CATEGORIES]), quartile)
    return stats.select(
        *partition,
        *CORRIDOR_COLUMNS[:12],
        F.rank().over(win(F.col("total_declared_value").desc_nulls_first())).cast("int").alias("value_rank"),
        F.rank().over(win(risk_desc)).cast("int").alias("risk_rank"),
        category.alias("risk_category"),
    )


def corridor_order() -> tuple:
    return (
        F.col("avg_risk_score").desc_nulls_first(),
        F.col("total_declared_value").desc_nulls_first(),
        "corridor", "origin_country_name", "dest_country_name", "transport_mode",
    )


def trade_corridor_analysis(
    fact: DataFrame,
    routes: DataFrame,
    as_of=None,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
) -> DataFrame:
    """Corridors of ``as_of``'s calendar year ranked by value and rounded mean risk."""
    day = _as_date(as_of) if as_of is not None else dt.date.today()
    lo, hi = day.year * 10000 + 101, day.year * 10000 + 1231
    dk = F.col("date_key")
    year_rows = fact.filter(dk.between(lo, hi) & on_calendar(dk, calendar_start, calendar_end))
    return rank_corridors(corridor_stats(year_rows, routes)).orderBy(*corridor_order())


def trade_corridor_history(
    fact: DataFrame,
    routes: DataFrame,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
) -> DataFrame:
    """The corridor ranking of every calendar year, ranked within each year."""
    dk = F.col("date_key")
    rows = fact.filter(on_calendar(dk, calendar_start, calendar_end)).withColumn(
        "year", F.floor(dk / 10000).cast("smallint")
    )
    ranked = rank_corridors(corridor_stats(rows, routes, ["year"]), ["year"])
    return ranked.orderBy("year", *corridor_order())


# ---------------------------------------------------------------------------
# Seasonality
# ---------------------------------------------------------------------------


def seasonal_patterns(fact: DataFrame) -> DataFrame:
    """Mean trade per month of year across years, with indexes and a season label."""
    dk = F.col("date_key")
    monthly = (
        fact.filter(on_calendar(dk))
        .withColumn("year", F.floor(dk / 10000).cast("int"))
        .withColumn("month", (F.floor(dk / 100) % 100).cast("int"))
        .groupBy("year", "month")
        .agg(
            M.rows().cast("decimal(20,0)").alias("n"),
            F.sum("declared_value").alias("value"),
            F.sum("weight_kg").alias("weight"),
            F.sum("duty_amount").alias("duty"),
            F.try_divide(F.sum("risk_score"), F.count("risk_score").cast("decimal(20,0)")).alias("risk"),
            M.flagged().cast("decimal(20,0)").alias("flagged"),
            M.distinct("importer_key").cast("decimal(20,0)").alias("importers"),
        )
    )
    averages = monthly.groupBy("month").agg(
        M.mean_rounded("n", 0, "decimal(20,0)").alias("avg_declarations"),
        M.mean_rounded("value", 2, "decimal(25,2)").alias("avg_value"),
        M.mean_rounded("weight", 2, "decimal(22,2)").alias("avg_weight_kg"),
        M.mean_rounded("duty", 2, "decimal(22,2)").alias("avg_duty"),
        M.mean_rounded("risk", 2, "decimal(5,2)").alias("avg_risk_score"),
        M.mean_rounded("flagged", 0, "decimal(20,0)").alias("avg_flagged"),
        M.mean_rounded("importers", 0, "decimal(20,0)").alias("avg_importers"),
        F.count_distinct("year").alias("years_observed"),
    )
    every = Window.partitionBy()  # at most twelve rows

    def index(col: str) -> Column:
        total = F.sum(col).over(every)
        months = F.count(col).over(every).cast("decimal(20,0)")
        return M.signed_ratio(F.col(col) * 100 * months, total, 1, "decimal(10,1)")

    with_index = averages.withColumn("volume_index", index("avg_declarations")).withColumn(
        "value_index", index("avg_value")
    )
    vi = F.col("volume_index")
    season = F.when(vi >= 120, "PEAK").when(vi >= 80, "NORMAL").otherwise("LOW")
    first_day = F.make_date(F.lit(2000), F.col("month"), F.lit(1))
    return with_index.orderBy("month").select(
        month_name(first_day, padded=False).alias("month_name"),
        "avg_declarations", "avg_value", "avg_weight_kg", "avg_duty", "avg_risk_score",
        "avg_flagged", "avg_importers", "volume_index", "value_index", "years_observed",
        season.alias("season_category"),
    )


# ---------------------------------------------------------------------------
# Commodity trends
# ---------------------------------------------------------------------------


def commodity_trends(fact: DataFrame, commodities: DataFrame) -> DataFrame:
    """Month-on-month change per HS chapter against the previous observed month."""
    dk = F.col("date_key")
    dim = commodities.select("commodity_key", "hs_chapter", "chapter_desc")
    monthly = (
        fact.filter(on_calendar(dk))
        .join(dim, "commodity_key")
        .withColumn("year", F.floor(dk / 10000).cast("smallint"))
        .withColumn("month", (F.floor(dk / 100) % 100).cast("smallint"))
        .groupBy("year", "month", "hs_chapter", "chapter_desc")
        .agg(
            M.rows().alias("declarations"),
            F.sum("declared_value").alias("total_value"),
            M.mean_rounded(M.unit_value(), 2, "decimal(25,2)").alias("avg_unit_value"),
            M.mean_rounded("risk_score", 2, "decimal(5,2)").alias("avg_risk_score"),
            M.flagged().alias("flagged_count"),
            M.distinct("importer_key").alias("distinct_importers"),
        )
    )
    w = Window.partitionBy("hs_chapter").orderBy("year", "month", F.col("chapter_desc").asc_nulls_last())
    prev_value = F.lag("total_value").over(w)
    prev_count = F.lag("declarations").over(w)
    prev_risk = F.lag("avg_risk_score").over(w)

    def change(now: Column, prev: Column) -> Column:
        cents = lambda value: (value.cast("decimal(25,2)") * 100).cast("decimal(27,0)")
        return M.signed_ratio((cents(now) - cents(prev)) * 100, cents(prev), 1, "decimal(10,1)")

    trends = monthly.select(
        "*",
        change(F.col("total_value"), prev_value).alias("value_change_pct"),
        change(F.col("declarations"), prev_count).alias("volume_change_pct"),
        F.round(F.col("avg_risk_score") - F.coalesce(prev_risk, F.col("avg_risk_score")), 2)
        .cast("decimal(6,2)")
        .alias("risk_score_delta"),
    )
    vc = F.col("value_change_pct")
    status = (
        F.when(vc > 50, "SURGE")
        .when(vc > 10, "GROWING")
        .when(vc < -50, "DECLINING_FAST")
        .when(vc < -10, "DECLINING")
        .otherwise("STABLE")
    )
    first_day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    return trends.orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("total_value").desc_nulls_first(),
        "hs_chapter", F.col("chapter_desc").asc_nulls_last(),
    ).select(
        "year",
        month_name(first_day, padded=False).alias("month_name"),
        "hs_chapter", "chapter_desc", "declarations", "total_value", "avg_unit_value",
        "avg_risk_score", "flagged_count", "distinct_importers", "value_change_pct",
        "volume_change_pct", "risk_score_delta", status.alias("trend_status"),
    )


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

SEASONAL_PATTERNS_SQL = f"""
WITH monthly AS (
  SELECT date_key // 10000 AS year, (date_key // 100) % 100 AS month,
         COUNT(*) AS n, SUM(declared_value) AS value, SUM(weight_kg) AS weight, SUM(duty_amount) AS duty,
         AVG(risk_score) AS risk, COUNT(*) FILTER (WHERE is_flagged) AS flagged,
         COUNT(DISTINCT importer_key) AS importers
  FROM {_FACT} f WHERE {_CAL} GROUP BY 1, 2),
averages AS (
  SELECT month,
         CAST({_r("SUM(n)", "COUNT(*)", 0)} AS DECIMAL(20,0)) AS avg_declarations,
         CAST({_r("CAST(SUM(value) * 100 AS HUGEINT)", "COUNT(*)", 0)} / 100.0 AS DECIMAL(25,2)) AS avg_value,
         CAST({_r("CAST(SUM(weight) * 1000 AS HUGEINT)", "COUNT(*) * 10", 0)} / 100.0 AS DECIMAL(22,2)) AS avg_weight_kg,
         CAST({_r("CAST(SUM(duty) * 100 AS HUGEINT)", "COUNT(*)", 0)} / 100.0 AS DECIMAL(22,2)) AS avg_duty,
         CAST(ROUND(AVG(risk), 2) AS DECIMAL(5,2)) AS avg_risk_score,
         CAST({_r("SUM(flagged)", "COUNT(*)", 0)} AS DECIMAL(20,0)) AS avg_flagged,
         CAST({_r("SUM(importers)", "COUNT(*)", 0)} AS DECIMAL(20,0)) AS avg_importers,
         COUNT(DISTINCT year) AS years_observed
  FROM monthly GROUP BY month),
indexed AS (
  SELECT *,
    CAST({_r("CAST(avg_declarations AS HUGEINT) * 100 * COUNT(*) OVER ()",
             "CAST(SUM(avg_declarations) OVER () AS HUGEINT)", 1)} AS DECIMAL(10,1)) AS volume_index,
    CAST({_r("CAST(avg_value * 100 AS HUGEINT) * 100 * COUNT(*) OVER ()",
             "CAST(SUM(avg_value * 100) OVER () AS HUGEINT)", 1)} AS DECIMAL(10,1)) AS value_index
  FROM averages)
SELECT monthname(make_date(2000, month, 1)) AS month_name, avg_declarations, avg_value, avg_weight_kg,
       avg_duty, avg_risk_score, avg_flagged, avg_importers, volume_index, value_index, years_observed,
       CASE WHEN volume_index >= 120 THEN 'PEAK' WHEN volume_index >= 80 THEN 'NORMAL' ELSE 'LOW' END
         AS season_category
FROM indexed ORDER BY month
"""

COMMODITY_TRENDS_SQL = f"""
WITH monthly AS (
  SELECT f.date_key // 10000 AS year, (f.date_key // 100) % 100 AS month, c.hs_chapter, c.chapter_desc,
         COUNT(*) AS declarations,
         CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_value,
         CAST(ROUND(AVG(CAST(f.declared_value AS DOUBLE) / NULLIF(CAST(f.weight_kg AS DOUBLE), 0)), 2)
              AS DECIMAL(25,2)) AS avg_unit_value,
         CAST({_mean("f.risk_score", 2, 2)} AS DECIMAL(5,2)) AS avg_risk_score,
         COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count,
         COUNT(DISTINCT f.importer_key) AS distinct_importers
  FROM {_FACT} f JOIN commodities c ON f.commodity_key = c.commodity_key
  WHERE {_CAL.replace("date_key", "f.date_key")}
  GROUP BY 1, 2, 3, 4),
lagged AS (
  SELECT *,
    LAG(total_value) OVER w AS pv, LAG(declarations) OVER w AS pd, LAG(avg_risk_score) OVER w AS pr
  FROM monthly
  WINDOW w AS (PARTITION BY hs_chapter ORDER BY year, month, chapter_desc NULLS LAST)),
changes AS (
  SELECT *,
    CAST({_r("CAST((total_value - pv) * 100 AS HUGEINT) * 100", "CAST(pv * 100 AS HUGEINT)", 1)}
         AS DECIMAL(10,1)) AS value_change_pct,
    CAST({_r("(declarations - pd) * 100", "pd", 1)} AS DECIMAL(10,1)) AS volume_change_pct,
    CAST(avg_risk_score - COALESCE(pr, avg_risk_score) AS DECIMAL(6,2)) AS risk_score_delta
  FROM lagged)
SELECT CAST(year AS SMALLINT) AS year, monthname(make_date(year, month, 1)) AS month_name, hs_chapter,
       chapter_desc, declarations, total_value, avg_unit_value, avg_risk_score, flagged_count,
       distinct_importers, value_change_pct, volume_change_pct, risk_score_delta,
       CASE WHEN value_change_pct > 50 THEN 'SURGE' WHEN value_change_pct > 10 THEN 'GROWING'
            WHEN value_change_pct < -50 THEN 'DECLINING_FAST' WHEN value_change_pct < -10 THEN 'DECLINING'
            ELSE 'STABLE' END AS trend_status
FROM changes
ORDER BY year DESC, month DESC, total_value DESC
"""

TRADE_CORRIDOR_HISTORY_SQL = f"""
WITH corridors AS (
  SELECT CAST(f.date_key // 10000 AS SMALLINT) AS year,
         r.origin_country_code || ' → ' || r.dest_country_code AS corridor,
         r.origin_country_name, r.dest_country_name, r.transport_mode,
         COUNT(*) AS total_declarations, COUNT(DISTINCT f.importer_key) AS distinct_importers,
         CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_declared_value,
         CAST(SUM(f.weight_kg) AS DECIMAL(22,3)) AS total_weight_kg,
         CAST(SUM(f.duty_amount) AS DECIMAL(22,2)) AS total_duty_collected,
         CAST({_mean("f.risk_score", 2, 2)} AS DECIMAL(5,2)) AS avg_risk_score,
         COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count,
         CAST({_r("100 * COUNT(*) FILTER (WHERE f.is_flagged)", "COUNT(*)", 1)} AS DECIMAL(4,1)) AS flagged_pct
  FROM {_FACT} f JOIN routes r ON f.route_key = r.route_key
  WHERE {_CAL.replace("date_key", "f.date_key")}
  GROUP BY f.date_key // 10000, r.origin_country_code, r.origin_country_name, r.dest_country_code,
           r.dest_country_name, r.transport_mode)
SELECT year, corridor, origin_country_name, dest_country_name, transport_mode, total_declarations,
       distinct_importers, total_declared_value, total_weight_kg, total_duty_collected, avg_risk_score,
       flagged_count, flagged_pct,
       CAST(RANK() OVER (PARTITION BY year ORDER BY total_declared_value DESC NULLS FIRST) AS INTEGER) AS value_rank,
       CAST(RANK() OVER (PARTITION BY year ORDER BY avg_risk_score DESC NULLS FIRST) AS INTEGER) AS risk_rank,
       CASE NTILE(4) OVER (PARTITION BY year ORDER BY avg_risk_score DESC NULLS FIRST, corridor,
                           origin_country_name, dest_country_name, transport_mode)
         WHEN 1 THEN 'HIGH RISK' WHEN 2 THEN 'ELEVATED' WHEN 3 THEN 'MODERATE' ELSE 'LOW RISK' END AS risk_category
FROM corridors
ORDER BY year, avg_risk_score DESC NULLS FIRST, total_declared_value DESC
"""


def top_risk_importers_sql(as_of: str = "CURRENT_DATE", table: str = _FACT, importers: str = "importers",
                           calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END) -> str:
    """Reference SQL of :func:`top_risk_importers` for an as-of date expression."""
    cutoff = f"(({as_of})::DATE - INTERVAL 12 MONTH)::DATE"
    return f"""
WITH cut AS (
  SELECT CASE WHEN {cutoff} BETWEEN DATE '{calendar_start}' AND DATE '{calendar_end}'
              THEN CAST(strftime({cutoff}, '%Y%m%d') AS INTEGER) END AS k)
SELECT i.importer_id, i.importer_name, i.country_name AS importer_country,
       COUNT(*) AS total_declarations,
       CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_declared_value,
       CAST({_mean("f.risk_score", 2, 2)} AS DECIMAL(5,2)) AS avg_risk_score,
       MAX(f.risk_score) AS max_risk_score,
       COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count,
       CAST({_r("100 * COUNT(*) FILTER (WHERE f.is_flagged)", "COUNT(*)", 1)} AS DECIMAL(4,1)) AS flagged_pct,
       COUNT(DISTINCT f.commodity_key) AS distinct_commodities,
       COUNT(DISTINCT f.route_key) AS distinct_routes,
       array_to_string(list_sort(list_distinct(list(f.risk_level))), ', ') AS risk_levels_seen
FROM {table} f JOIN {importers} i ON f.importer_key = i.importer_key, cut
WHERE f.date_key >= cut.k
GROUP BY i.importer_id, i.importer_name, i.country_name
HAVING COUNT(*) >= 5
ORDER BY avg_risk_score DESC NULLS FIRST, total_declared_value DESC NULLS FIRST,
         importer_id, importer_name, importer_country
LIMIT 25
"""


TOP_RISK_IMPORTERS_SQL = top_risk_importers_sql()
