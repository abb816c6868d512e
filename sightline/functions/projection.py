"""WGS84 longitude and latitude to Ordnance Survey National Grid metres, and back.

The transform follows the Ordnance Survey's published guide: a seven-parameter
Helmert shift from WGS84 to OSGB36 cartesian coordinates, a return to latitude
and longitude on the Airy 1830 ellipsoid, then the Transverse Mercator grid
projection. The chain is some forty trigonometric steps; as Spark column
arithmetic it fuses into one generated method beyond the JVM's 64 KB limit and
falls back to interpreted evaluation, so it runs instead as vectorised NumPy on
Arrow batches inside a pandas UDF: one call per batch, no per-row Python.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 ellipsoid semi-axes in metres.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245
# Helmert shift WGS84 -> OSGB36: translation (m), scale (ppm), rotation (arcsec).
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_S_PPM = 20.4894
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)
# Airy 1830 ellipsoid and the National Grid's true and false origins.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
F0 = 0.9996012717
LAT0_DEG = 49.0
LON0_DEG = -2.0
E0 = 400000.0
N0 = -100000.0


def wgs84_to_osgb36(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Helmert shift of WGS84 degrees to OSGB36 latitude and longitude in radians."""
    e2 = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_A ** 2
    phi, lam = np.radians(lat), np.radians(lon)
    nu = WGS84_A / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    x = nu * np.cos(phi) * np.cos(lam)
    y = nu * np.cos(phi) * np.sin(lam)
    z = (1 - e2) * nu * np.sin(phi)
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_ARCSEC)
    tx, ty, tz = HELMERT_T
    x2 = tx + (1 + s) * x - rz * y + ry * z
    y2 = ty + rz * x + (1 + s) * y - rx * z
    z2 = tz - ry * x + rx * y + (1 + s) * z
    a, b = AIRY_A, AIRY_B
    e2a = (a * a - b * b) / (a * a)
    ep2 = (a * a - b * b) / (b * b)
    p = np.sqrt(x2 * x2 + y2 * y2)
    lam2 = np.arctan2(y2, x2)
    th = np.arctan2(z2 * a, p * b)
    # Bowring's closed form, then one fixed-point refinement.
    phi2 = np.arctan2(z2 + ep2 * b * np.sin(th) ** 3, p - e2a * a * np.cos(th) ** 3)
    nu2 = a / np.sqrt(1 - e2a * np.sin(phi2) ** 2)
    phi2 = np.arctan2(z2 + e2a * nu2 * np.sin(phi2), p)
    return phi2, lam2


def transverse_mercator(phi: np.ndarray, lam: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """National Grid easting and northing of Airy 1830 latitude and longitude in radians."""
    a, b = AIRY_A, AIRY_B
    e2 = (a * a - b * b) / (a * a)
    n = (a - b) / (a + b)
    phi0, lam0 = math.radians(LAT0_DEG), math.radians(LON0_DEG)
    sin2 = np.sin(phi) ** 2
    nu = a * F0 / np.sqrt(1 - e2 * sin2)
    rho = a * F0 * (1 - e2) / (1 - e2 * sin2) ** 1.5
    eta2 = nu / rho - 1
    dl = lam - lam0
    m = b * F0 * (
        (1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * (phi - phi0)
        - (3 * n + 3 * n ** 2 + 21.0 / 8 * n ** 3) * np.sin(phi - phi0) * np.cos(phi + phi0)
        + (15.0 / 8 * n ** 2 + 15.0 / 8 * n ** 3) * np.sin(2 * (phi - phi0)) * np.cos(2 * (phi + phi0))
        - 35.0 / 24 * n ** 3 * np.sin(3 * (phi - phi0)) * np.cos(3 * (phi + phi0))
    )
    sphi, cphi, tphi = np.sin(phi), np.cos(phi), np.tan(phi)
    t2 = tphi * tphi
    t4 = t2 * t2
    term_i = m + N0
    term_ii = nu / 2 * sphi * cphi
    term_iii = nu / 24 * sphi * cphi ** 3 * (5 - t2 + 9 * eta2)
    term_iiia = nu / 720 * sphi * cphi ** 5 * (61 - 58 * t2 + t4)
    term_iv = nu * cphi
    term_v = nu / 6 * cphi ** 3 * (nu / rho - t2)
    term_vi = nu / 120 * cphi ** 5 * (5 - 18 * t2 + t4 + 14 * eta2 - 58 * t2 * eta2)
    north = term_i + term_ii * dl ** 2 + term_iii * dl ** 4 + term_iiia * dl ** 6
    east = E0 + term_iv * dl + term_v * dl ** 3 + term_vi * dl ** 5
    return east, north


def grid_to_wgs84(east: np.ndarray, north: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """WGS84 longitude and latitude whose place on the National Grid is the given one.

    A guess is moved by what its place on the grid is off, until it fits to a
    fraction of a millimetre. The steps shrink because the grid is nearly true
    to scale and direction.
    """
    metres = math.radians(WGS84_A)  # of one degree along the equator
    lat = LAT0_DEG + (north - N0) / metres
    lon = LON0_DEG + (east - E0) / (metres * np.cos(np.radians(lat)))
    for _ in range(20):
        e, n = transverse_mercator(*wgs84_to_osgb36(lon, lat))
        if np.all(np.nan_to_num(np.maximum(np.abs(east - e), np.abs(north - n))) < 1e-5):
            break
        lat = lat + (north - n) / metres
        lon = lon + (east - e) / (metres * np.cos(np.radians(lat)))
    return lon, lat


GRID_TYPE = T.StructType([T.StructField("e", T.DoubleType()), T.StructField("n", T.DoubleType())])


def _frame(east: np.ndarray, north: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"e": east, "n": north})


@F.pandas_udf(GRID_TYPE)
def _grid_udf(lon: pd.Series, lat: pd.Series) -> pd.DataFrame:
    with np.errstate(invalid="ignore"):
        phi, lam = wgs84_to_osgb36(lon.to_numpy("float64", na_value=np.nan), lat.to_numpy("float64", na_value=np.nan))
        return _frame(*transverse_mercator(phi, lam))


@F.pandas_udf(GRID_TYPE)
def _grid_osgb36_udf(lon: pd.Series, lat: pd.Series) -> pd.DataFrame:
    with np.errstate(invalid="ignore"):
        phi = np.radians(lat.to_numpy("float64", na_value=np.nan))
        lam = np.radians(lon.to_numpy("float64", na_value=np.nan))
        return _frame(*transverse_mercator(phi, lam))


DEGREES_TYPE = T.StructType([T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())])


@F.pandas_udf(DEGREES_TYPE)
def degrees(east: pd.Series, north: pd.Series) -> pd.DataFrame:
    """WGS84 longitude and latitude of National Grid easting and northing, as a struct."""
    with np.errstate(invalid="ignore"):
        lon, lat = grid_to_wgs84(east.to_numpy("float64", na_value=np.nan), north.to_numpy("float64", na_value=np.nan))
    return pd.DataFrame({"longitude": lon, "latitude": lat})


def _attach(df: DataFrame, udf, lon: str, lat: str, east: str, north: str) -> DataFrame:
    known = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    g = "__grid"
    out = df.withColumn(g, F.when(known, udf(F.col(lon).cast("double"), F.col(lat).cast("double"))))
    return out.withColumns({east: F.nanvl(F.col(g + ".e"), F.lit(None).cast("double")),
                            north: F.nanvl(F.col(g + ".n"), F.lit(None).cast("double"))}).drop(g)


def with_grid(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
              east: str = "easting", north: str = "northing") -> DataFrame:
    """Add National Grid easting and northing for WGS84 longitude and latitude columns.

    A row missing either coordinate gets null easting and northing.
    """
    return _attach(df, _grid_udf, lon, lat, east, north)


def with_grid_from_osgb36(df: DataFrame, lon: str, lat: str, east: str = "easting",
                          north: str = "northing") -> DataFrame:
    """Project coordinates already on OSGB36 (no Helmert shift); used to check the grid formulas."""
    return _attach(df, _grid_osgb36_udf, lon, lat, east, north)
