"""Loading every landed table of a data folder into cleaned DataFrames."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.config import HOURLY_FEEDS, REQUIRED_FEEDS, TS
from gridcast.sources import gas, reserves, weather
from gridcast.sources.files import read_year_files
from gridcast.sources.landing import align_feeds, clean_feed, read_table


class MissingFeedError(RuntimeError):
    """A required feed could not be read."""


@dataclass
class Landings:
    """Raw landed tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw(self, name: str) -> DataFrame | None:
        """The raw table, or None when it cannot be found (optional feeds)."""
        if name not in self._cache:
            try:
                self._cache[name] = self.read(name)
            except AnalysisException as e:
                if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                    raise
                if name in REQUIRED_FEEDS:
                    raise MissingFeedError(f"required feed {name} not found under {self.data_dir}") from e
                self._cache[name] = None
        return self._cache[name]

    def needed(self, name: str) -> DataFrame:
        """The raw table of a job that can't do without it."""
        raw = self.raw(name)
        if raw is None:
            raise MissingFeedError(f"{name} not found under {self.data_dir}")
        return raw

    def clean(self, feed: str, with_year: bool = False) -> DataFrame | None:
        raw = self.raw(feed)
        return None if raw is None else clean_feed(raw, feed, with_year)

    def clean_feeds(self, feeds=HOURLY_FEEDS) -> dict[str, DataFrame | None]:
        return {f: self.clean(f) for f in feeds}

    def hourly(self, feeds=HOURLY_FEEDS) -> dict[str, DataFrame | None]:
        """The raw hourly feeds by name, None for absent ones."""
        return {f: self.raw(f) for f in feeds}

    def wide_feeds(self, feeds=HOURLY_FEEDS, since: dt.datetime | None = None) -> DataFrame:
        """All available hourly feeds cleaned and aligned in one aggregate,
        with ``_has_<feed>`` presence flags; absent feeds add NULL columns.
        Only hours from ``since`` on are read, if given."""
        raws = self.hourly(feeds)
        if since is not None:
            raws = {f: r if r is None else r.where(F.col(TS) >= F.lit(since)) for f, r in raws.items()}
        return align_feeds(raws)

    def gas_daily(self) -> DataFrame | None:
        raw = self.raw("gas_days")
        return None if raw is None else gas.clean_gas_days(raw)

    def gas_hourly(self, since: dt.datetime | None = None) -> DataFrame | None:
        daily = self.gas_daily()
        return None if daily is None else gas.spread_daily_to_hours(daily, since=since)

    def site_hours(self) -> DataFrame | None:
        raw = self.raw("weather_payloads")
        return None if raw is None else weather.site_hours(raw)

    def weather_mean(self) -> DataFrame | None:
        hours, sites = self.site_hours(), self.raw("weather_sites")
        if hours is None or sites is None:
            return None
        return weather.site_mean(hours, sites)

    def reserves(self) -> DataFrame | None:
        raw = self.raw("reserve_feeds")
        return None if raw is None else reserves.merge_reserve_feeds(raw)


class FileLandings(Landings):
    """Yearly CSV files per feed: all landings of the hourly feeds, and daily gas prices,
    mean weather and merged reserves as they are."""

    def read(self, name: str) -> DataFrame:
        return read_year_files(self.spark, self.data_dir, name)

    def gas_daily(self) -> DataFrame | None:
        return self.raw("gas_days")

    def weather_mean(self) -> DataFrame | None:
        return self.raw("weather")

    def reserves(self) -> DataFrame | None:
        return self.raw("reserves")
