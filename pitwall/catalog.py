"""Registry of queries and forecasts by name. A query takes a Spark session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import queries as analytics
from pitwall.features import queries as features
from pitwall.models import lap_forecast, race_outcomes, season_outcomes
from pitwall.models import queries as models
from pitwall.plans import queries as plans
from pitwall.quality import queries as quality
from pitwall.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, features, quality, analytics, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

FORECASTS = {
    "podium": race_outcomes.PODIUM,
    "finish": race_outcomes.FINISH,
    "title": season_outcomes.TITLE_FORECAST,
    "exit": season_outcomes.EXIT_FORECAST,
    "next-lap": lap_forecast.NEXT_LAP,
}
