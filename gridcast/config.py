"""Domain constants: feeds, local zone, holidays, price regimes, scenarios.

Values that define results (holiday dates, regime thresholds, scenario
factors, month names) live here, together, as plain literals.
"""

from __future__ import annotations

import datetime as dt

# Market local time: UTC+3 all year. Any Java zone id works ("Europe/Istanbul").
LOCAL_ZONE = "+03:00"

KEY = "series_id"
TS = "ts"
ARRIVAL = ("run_id", "run_row")

# Hourly market feeds: table name -> measure columns, in output order.
HOURLY_FEEDS: dict[str, tuple[str, ...]] = {
    "dam_prices": ("price",),
    "load_plans": ("load_plan",),
    "generation_plans": (
        "planned_total_gen",
        "planned_wind_gen",
        "planned_solar_gen",
        "planned_gas_gen",
    ),
    "balancing_prices": ("smp",),
    "realised_generation": ("actual_total_gen",),
    "offer_volumes": ("price_independent_sales",),
}
REQUIRED_FEEDS = ("dam_prices", "load_plans", "generation_plans")
PLAN_FEEDS = ("load_plans", "generation_plans", "offer_volumes")

WEATHER_MEASURES = ("temperature", "wind_speed", "solar_radiation", "precipitation", "cloud_cover")
# Payload array name -> our column name.
WEATHER_ARRAYS = {
    "temperature_2m": "temperature",
    "windspeed_10m": "wind_speed",
    "direct_radiation": "solar_radiation",
    "precipitation": "precipitation",
    "cloudcover": "cloud_cover",
}
# Weather used for a target day without a usable forecast.
DEFAULT_WEATHER = {
    "temperature": 15.0,
    "wind_speed": 10.0,
    "solar_radiation": 0.0,
    "precipitation": 0.0,
    "cloud_cover": 50.0,
}

RESERVE_FEEDS = ("sfk_price", "sfk_amount", "pfk_price", "pfk_amount")

# Accepted shapes of offset-bearing time text (gas days, reserve hours).
OFFSET_TIME_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ssxxx",
    "yyyy-MM-dd'T'HH:mmxxx",
    "yyyy-MM-dd HH:mm:ssxxx",
)

# Public holidays by UTC date. Fixed dates repeat every year; religious
# feasts move and are listed as inclusive (first, last) ranges per year.
HOLIDAY_YEARS = (2024, 2025, 2026)
FIXED_HOLIDAYS = ("01-01", "04-23", "05-01", "05-19", "07-15", "08-30", "10-29")
FEAST_RANGES = (
    ("2024-04-10", "2024-04-12"),
    ("2024-06-16", "2024-06-19"),
    ("2025-03-30", "2025-04-01"),
    ("2025-06-06", "2025-06-09"),
    ("2026-03-20", "2026-03-22"),
    ("2026-05-27", "2026-05-30"),
)


def holiday_dates(
    years=HOLIDAY_YEARS, fixed=FIXED_HOLIDAYS, feasts=FEAST_RANGES
) -> list[dt.date]:
    """All holiday dates: fixed month-days of each year plus feast ranges."""
    out = {dt.date.fromisoformat(f"{y}-{md}") for y in years for md in fixed}
    for first, last in feasts:
        d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        while d <= end:
            out.add(d)
            d += dt.timedelta(days=1)
    return sorted(out)


# Price regimes by UTC date: (first date, high, snap, cap). The first entry
# applies to everything before the second entry's date.
PRICE_REGIMES = (
    ("1900-01-01", 2600.0, 2900.0, 3400.0),
    ("2026-04-04", 2800.0, 3200.0, 4500.0),
)
FLOOR_PRICE = 150.0  # below this the price snaps to 0
LOW_PRICE = 500.0  # below this a high renewable share snaps to 0
RENEWABLE_SHARE = 0.35
OFFER_SHARE = 0.20

# Scenario multipliers for the six-month projection.
HYDROLOGY = {"wet": 0.85, "normal": 1.0, "dry": 1.15}
HEAT = {"normal": 1.0, "hot": 1.05, "extreme": 1.12}

# Turkish month names, January to December.
MONTH_NAMES_TR = (
    "Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran",
    "Temmuz", "Ağustos", "Eylül", "Ekim", "Kasım", "Aralık",
)

# Day-ahead serving: blend weights for an unpublished plan.
BLEND_WEIGHTS = {"week_ago": 0.40, "mean_3d": 0.25, "mean_same_weekday": 0.25, "mean_14d": 0.10}
PLAN_COLUMNS = (
    "load_plan",
    "planned_total_gen",
    "planned_wind_gen",
    "planned_solar_gen",
    "planned_gas_gen",
    "price_independent_sales",
)
PLAN_GROUPS = {
    "load": ("load_plans", ("load_plan",)),
    "generation": (
        "generation_plans",
        ("planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen"),
    ),
    "offers": ("offer_volumes", ("price_independent_sales",)),
}
HISTORY_ROWS = 360  # latest rows per feed kept for serving (15 days of hours)

# Default target day and last history day of the landed data.
DEFAULT_TARGET_DAY = "2026-04-16"
DEFAULT_LAST_DAY = "2026-04-15"
