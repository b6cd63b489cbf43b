"""Danger thresholds, expected levels and distance bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is dangerous when both sensors are strictly above these levels.
DANGER_MQ7 = 5.0
DANGER_MQ135 = 5.0

# Expected (baseline) levels: within CUTOFF_KM of a city, and beyond it.
CUTOFF_KM = 50.0
NEAR_LEVELS = {"mq7": 100.0, "mq135": 200.0}
FAR_LEVELS = {"mq7": 10.0, "mq135": 20.0}

# How far a level may stray from its baseline before it is reported.
DEVIATION_LIMIT = 5.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def dangerous(mq7: Column | str = "mq7", mq135: Column | str = "mq135",
              mq7_limit: float | Column = DANGER_MQ7, mq135_limit: float | Column = DANGER_MQ135) -> Column:
    """True when both levels exceed their limits, false otherwise (never null).

    Spark orders NaN above every number, so a NaN level counts as above.
    """
    return F.coalesce((_col(mq7) > mq7_limit) & (_col(mq135) > mq135_limit),
                      F.lit(False))


def baseline_level(distance_km: Column | str, sensor: str, cutoff_km: float = CUTOFF_KM,
                   near: dict | None = None, far: dict | None = None) -> Column:
    """Expected level of a sensor ("mq7" or "mq135") from the distance to the nearest city.

    Beyond the cutoff (NaN included) the far level, up to and including it the
    near level; a null distance gives null.
    """
    near = near or NEAR_LEVELS
    far = far or FAR_LEVELS
    if sensor not in near or sensor not in far:
        raise ValueError(f"unknown sensor {sensor!r}; expected one of {sorted(near)}")
    d = _col(distance_km)
    return (F.when(d.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(d) | (d > F.lit(cutoff_km)), F.lit(float(far[sensor])))
            .otherwise(F.lit(float(near[sensor]))))


def distance_band(distance_km: Column | str, cutoff_km: float = CUTOFF_KM) -> Column:
    """'near' up to and including the cutoff, 'far' beyond it or NaN, 'unknown' when null."""
    d = _col(distance_km)
    return (F.when(d.isNull(), "unknown")
            .when(F.isnan(d) | (d > F.lit(cutoff_km)), "far")
            .otherwise("near"))


def deviation(level: Column | str, base: Column | str) -> Column:
    """Level minus its baseline (null when either is null)."""
    return _col(level) - _col(base)


def strays(level: Column | str, base: Column | str, limit: float = DEVIATION_LIMIT) -> Column:
    """True when a level is NaN or differs from its baseline by more than the limit."""
    lv = _col(level)
    return F.coalesce(F.isnan(lv) | (F.abs(lv - _col(base)) > F.lit(limit)), F.lit(False))


def sensor_state(level: Column | str, limit: float) -> Column:
    """'above' (NaN included), 'not_above', or 'missing' for a null level."""
    lv = _col(level)
    return F.when(lv.isNull(), "missing").when(lv > F.lit(limit), "above").otherwise("not_above")


def usable_level(level: Column | str) -> Column:
    """The level, or null when it is NaN, for means and other statistics."""
    lv = _col(level)
    return F.when(~F.isnan(lv), lv)
