"""Ellipsoidal geodesic distance as native Spark expressions.

Distances are solutions of the inverse geodesic problem on the WGS-84
ellipsoid, computed with Vincenty's iterative formula (Survey Review, 1975).
Each iteration is one projection that reads only the previous projection's
columns, so the plan grows linearly with the iteration count and the whole
computation stays inside whole-stage generated code (no Python, no
higher-order functions).  Repeated terms within an iteration are computed
once by the generated code's common-subexpression elimination.

Nearly antipodal points that have not settled by then go on in a loop; where
the iteration does not converge at all, the distance is null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)

ITERATIONS = 10
LATE_ITERATIONS = 2000
CONVERGED_RAD = 1e-10

_P = "__geo_"


def _num(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _late_step(su1: str, cu1: str, su2: str, cu2: str, big_l: str) -> str:
    """One iteration over a struct ``s`` of the current values, unless it has settled; SQL text."""
    f = WGS84_F
    spherical = (f"NAMED_STRUCT('lam', s.lam, 'ss', SQRT(POW({cu2} * SIN(s.lam), 2) + "
                 f"POW({cu1} * {su2} - {su1} * {cu2} * COS(s.lam), 2)), 'cs', {su1} * {su2} + {cu1} * {cu2} * COS(s.lam))")
    azimuth = ("NAMED_STRUCT('lam', p.lam, 'ss', p.ss, 'cs', p.cs, 'sa', "
               f"CASE WHEN p.ss = 0 THEN 0D ELSE {cu1} * {cu2} * SIN(p.lam) / p.ss END)")
    middle = ("NAMED_STRUCT('lam', q.lam, 'ss', q.ss, 'cs', q.cs, 'sa', q.sa, 'c2a', 1D - q.sa * q.sa, 'c2sm', "
              f"CASE WHEN q.sa * q.sa = 1 THEN 0D ELSE q.cs - 2D * {su1} * {su2} / (1D - q.sa * q.sa) END, 'c', "
              f"{_num(f / 16)} * (1D - q.sa * q.sa) * (4D + {_num(f)} * (4D - 3D * (1D - q.sa * q.sa))))")
    following = (f"NAMED_STRUCT('lam', {big_l} + (1D - r.c) * {_num(f)} * r.sa * (ATAN2(r.ss, r.cs) + r.c * r.ss * "
                 "(r.c2sm + r.c * r.cs * (-1D + 2D * r.c2sm * r.c2sm))), 'prev', r.lam, 'ss', r.ss, 'cs', r.cs, "
                 "'sigma', ATAN2(r.ss, r.cs), 'c2a', r.c2a, 'c2sm', r.c2sm)")
    # Each one-element array binds a struct, so that no term is written out more than once.
    return (f"CASE WHEN ABS(s.lam - s.prev) <= {_num(CONVERGED_RAD)} THEN s ELSE TRANSFORM(TRANSFORM(TRANSFORM("
            f"ARRAY({spherical}), p -> {azimuth}), q -> {middle}), r -> {following})[0] END")


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "km", iterations: int = ITERATIONS) -> DataFrame:
    """Add column ``out``: geodesic distance in km between two points in degrees.

    Null when any coordinate is null, or when the iteration does not settle
    (nearly antipodal points).  Callers keep latitudes within [-90, 90].
    Each stage is handed to Spark as one SQL expression, so building the
    plan costs a handful of calls however large the expressions are.
    """
    f, a, b = WGS84_F, WGS84_A_KM, WGS84_B_KM
    one_minus_f = _num(1 - f)

    def q(name: str) -> str:
        return f"`{name}`"

    def stage(frame: DataFrame, exprs: dict[str, str]) -> DataFrame:
        keep = [q(c) for c in frame.columns if c not in {_P + k for k in exprs}]
        return frame.selectExpr(*keep, *[f"{e} AS `{_P}{k}`" for k, e in exprs.items()])

    def v(name: str) -> str:
        return f"`{_P}{name}`"

    dlon = f"RADIANS({q(lon2)} - {q(lon1)})"
    d = stage(df, {
        "u1": f"ATAN({one_minus_f} * TAN(RADIANS({q(lat1)})))",
        "u2": f"ATAN({one_minus_f} * TAN(RADIANS({q(lat2)})))",
        "L": f"ATAN2(SIN({dlon}), COS({dlon}))",
    })
    d = stage(d, {"su1": f"SIN({v('u1')})", "cu1": f"COS({v('u1')})", "su2": f"SIN({v('u2')})",
                  "cu2": f"COS({v('u2')})", "lam": v("L")})
    su1, cu1, su2, cu2, big_l = v("su1"), v("cu1"), v("su2"), v("cu2"), v("L")
    for _ in range(iterations):
        # Two projections per iteration: the first binds the spherical terms,
        # the second the series terms and the next longitude difference.
        # Within each, repeated terms are computed once by the generated
        # code's common-subexpression elimination.
        lam = v("lam")
        sl, cl = f"SIN({lam})", f"COS({lam})"
        ss = f"SQRT(POW({cu2} * {sl}, 2) + POW({cu1} * {su2} - {su1} * {cu2} * {cl}, 2))"
        d = stage(d, {"prev": lam, "sl": sl,
                      "ss": ss, "cs": f"({su1} * {su2} + {cu1} * {cu2} * {cl})"})
        ss, cs, sl = v("ss"), v("cs"), v("sl")
        sa = f"(CASE WHEN {ss} = 0 THEN 0D ELSE {cu1} * {cu2} * {sl} / {ss} END)"
        c2a = f"(1D - POW({sa}, 2))"
        c2sm = f"(CASE WHEN {c2a} = 0 THEN 0D ELSE {cs} - 2D * {su1} * {su2} / {c2a} END)"
        big_c = f"({_num(f / 16)} * {c2a} * (4D + {_num(f)} * (4D - 3D * {c2a})))"
        sigma = f"ATAN2({ss}, {cs})"
        lam_next = (f"{big_l} + (1D - {big_c}) * {_num(f)} * {sa} * ({sigma} + {big_c} * {ss} * "
                    f"({c2sm} + {big_c} * {cs} * (-1D + 2D * POW({c2sm}, 2))))")
        d = stage(d, {"lam": lam_next, "sigma": sigma, "c2a": c2a, "c2sm": c2sm})
    # Nearly antipodal pairs settle slowly; only they go on, in a loop.
    start = ", ".join(f"'{k}', {v(k)}" for k in ("lam", "prev", "ss", "cs", "sigma", "c2a", "c2sm"))
    d = stage(d, {"late": f"CASE WHEN ABS({v('lam')} - {v('prev')}) > {_num(CONVERGED_RAD)} THEN "
                          f"AGGREGATE(SEQUENCE(1, {LATE_ITERATIONS}), NAMED_STRUCT({start}), (s, i) -> {_late_step(su1, cu1, su2, cu2, big_l)}) END"})
    d = stage(d, {k: f"COALESCE({v('late')}.{k}, {v(k)})" for k in ("lam", "prev", "ss", "cs", "sigma", "c2a", "c2sm")})
    d = stage(d, {"usq": f"{v('c2a')} * {_num((a * a - b * b) / (b * b))}"})
    u = v("usq")
    d = stage(d, {"A": f"1D + {u} / 16384D * (4096D + {u} * (-768D + {u} * (320D - 175D * {u})))",
                  "B": f"{u} / 1024D * (256D + {u} * (-128D + {u} * (74D - 47D * {u})))"})
    ss, cs, c2sm, bb = v("ss"), v("cs"), v("c2sm"), v("B")
    d = stage(d, {"dsig": f"{bb} * {ss} * ({c2sm} + {bb} / 4D * ({cs} * (-1D + 2D * {c2sm} * {c2sm}) - "
                          f"{bb} / 6D * {c2sm} * (-3D + 4D * {ss} * {ss}) * (-3D + 4D * {c2sm} * {c2sm})))"})
    km = (f"CASE WHEN ABS({v('lam')} - {v('prev')}) <= {_num(CONVERGED_RAD)} "
          f"THEN {_num(b)} * {v('A')} * ({v('sigma')} - {v('dsig')}) END")
    # The distance leaves through a one-row generator: a later filter on it
    # must not be pushed down through the iteration, where substituting each
    # stage's aliases would multiply the expression at every level.
    keep = [q(c) for c in d.columns if not c.startswith(_P) and c != out]
    return d.selectExpr(*keep, f"inline(array(named_struct('{out}', {km})))")


def valid_position(lat: Column | str, lon: Column | str, check_lon: bool = True) -> Column:
    """True for a finite position with latitude in [-90, 90] (and longitude in [-180, 180])."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    ok = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo) & la.between(-90.0, 90.0)
    if check_lon:
        ok = ok & lo.between(-180.0, 180.0)
    else:
        ok = ok & (F.abs(lo) < F.lit(math.inf))
    return F.coalesce(ok, F.lit(False))

