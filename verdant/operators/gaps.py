"""Days on which a site has no weather of its own, decided with that of the nearest site."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.operators import rules as rule_ops

EARTH_RADIUS_M = 6_371_000
# Sites on either side, by latitude, whose distances bound the search.
FIRST_LOOK = 4


def _points(sites: pd.DataFrame) -> np.ndarray:
    """Places on the unit sphere, one row per site."""
    lat, lon = np.radians(sites["latitude"].to_numpy()), np.radians(sites["longitude"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _metres(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distances in whole metres."""
    chord = np.sqrt(((others - point) ** 2).sum(axis=1))
    return np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1))).astype(np.int64)


def nearest_of_day(day: pd.DataFrame) -> pd.DataFrame:
    """For one date's sites, the nearest site with weather of each one without; the smaller id of equally near ones.

    Sources are sorted by height above the equator's plane. Two sites are at
    least as far apart as their heights, so only a band around a site is searched.
    """
    sources = day[day["own"]]
    sources = sources.assign(height=_points(sources)[:, 2]).sort_values("height")
    gaps = day[~day["own"]] if len(sources) else day[:0]
    places, heights, ids = _points(sources), sources["height"].to_numpy(), sources["park_id"].to_numpy()
    found = []
    for point in _points(gaps):
        at = np.searchsorted(heights, point[2])
        bound = _metres(point, places[max(at - FIRST_LOOK, 0):at + FIRST_LOOK]).min() + 1
        reach = 2 * np.sin(min(bound / (2 * EARTH_RADIUS_M), np.pi / 2)) + 1e-12
        low, high = np.searchsorted(heights, [point[2] - reach, point[2] + reach])
        metres = _metres(point, places[low:high])
        nearest = metres.min()
        found.append((ids[low:high][metres == nearest].min(), nearest))
    source, distance = zip(*found) if found else ((), ())
    return pd.DataFrame({"park_id": gaps["park_id"].to_numpy(), "forecast_date": gaps["forecast_date"].to_numpy(),
                         "source_park_id": np.array(source, np.int64), "distance_m": np.array(distance, np.int64)})


def nearest_sources(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """(park_id, forecast_date, source_park_id, distance_m) of every site's days without a row in ``daily``.

    Days run from the first to the last date of ``daily``; a date without any
    row has no source. Each date is searched on its own, with one row per site.
    """
    first, last = daily.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = sites.select("park_id", "latitude", "longitude", F.explode(dates).alias("forecast_date"))
    own = daily.select("park_id", "forecast_date", F.lit(True).alias("own"))
    marked = days.join(own, ["park_id", "forecast_date"], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    return marked.groupBy("forecast_date").applyInPandas(
        nearest_of_day, "park_id bigint, forecast_date date, source_park_id bigint, distance_m bigint")


def decide_lent_days(daily: DataFrame, lent: DataFrame, tasks_raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Decisions for the days of ``lent`` (see :func:`nearest_sources`), with their source.

    Rules that look at other days see a site's own and lent days alike. Only lent days are paired with tasks.
    """
    source = daily.select(F.col("park_id").alias("source_park_id"), "forecast_date", *METRIC_NAMES)
    borrowed = lent.join(source, ["source_park_id", "forecast_date"]).select("park_id", "forecast_date", *METRIC_NAMES)
    sets = rule_ops.task_rule_sets(tasks_raw, rules)
    size, span = rule_ops.rule_set_extent(sets)
    both = daily.select("park_id", "forecast_date", *METRIC_NAMES).unionByName(borrowed)
    days = rule_ops.with_neighbours(both, span).join(lent, ["park_id", "forecast_date"])
    return rule_ops.with_winner(rule_ops.pair_with_tasks(days, sets, size)).select(
        "park_id", "task_id", F.col("forecast_date").alias("schedule_date"), *rule_ops.decision_columns(),
        "source_park_id", "distance_m")
