"""Balance origin-destination matrices to population margins.

Each city-date matrix is rescaled by iterative proportional fitting so that
origin totals equal the origins' mobile population while each destination
keeps its share of arrivals. The fit is iterative per matrix, which the
built-in operators cannot express, so each city-date runs as one
``applyInPandas`` group; a group is one city-date's district pairs, bounded
by the square of the city's district count, not by the trip volume.
"""

from __future__ import annotations

import sys
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, END = "start_polygon_name", "end_polygon_name"
OUTPUT_SCHEMA = "city string, date date, start_polygon_name string, end_polygon_name string, trips double"


CHECK_EVERY = 16


def _overfull(side: np.ndarray, other: np.ndarray, growth: np.ndarray, needs: np.ndarray, room: np.ndarray, tol: float) -> bool:
    """Whether some districts of one side need more trips than all their partners together may have.

    Such districts keep growing fastest while the matrix is rescaled, so sets of the fastest ones are tried.
    """
    order = np.argsort(-growth, kind="stable")
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order))
    reached = np.full(len(room), len(order) - 1)
    np.minimum.at(reached, other, rank[side])
    within = np.cumsum(np.bincount(reached, weights=room, minlength=len(order)))
    return bool(np.any(np.cumsum(needs[order]) * (1 - tol) > within * (1 + tol)))


def fit_matrix(origin: np.ndarray, dest: np.ndarray, trips: np.ndarray, row_target: np.ndarray,
               tol: float = 1e-3) -> np.ndarray | None:
    """Scaled cell values ``a_o * b_d * trips`` meeting both margins within ``tol``, or None if none exist.

    Rescales until the margins fit, or a set of origins or of destinations proves that they can't.
    """
    n_o, n_d = int(origin.max()) + 1, int(dest.max()) + 1
    scale = row_target.sum() / trips.sum()
    col_target = np.bincount(dest, weights=trips, minlength=n_d) * scale
    fitted = trips * scale
    for turn in count():
        # Destinations are exact here. Half of what origins lack is made up, so both sides share the error.
        growth = row_target / np.bincount(origin, weights=fitted, minlength=n_o)
        shared = fitted * (2 * growth / (1 + growth))[origin]
        errors = [np.abs(np.bincount(side, weights=shared, minlength=len(target)) / target - 1)
                  for side, target in ((origin, row_target), (dest, col_target))]
        if max(e.max() for e in errors) <= tol:
            return shared
        fitted = fitted * growth[origin]
        arrivals = col_target / np.bincount(dest, weights=fitted, minlength=n_d)
        if turn % CHECK_EVERY == 0 and (_overfull(origin, dest, growth, row_target, col_target, tol) or _overfull(dest, origin, arrivals, col_target, row_target, tol)):
            return None
        fitted = fitted * arrivals[dest]


def _balance_group(pdf: pd.DataFrame) -> pd.DataFrame:
    o_codes, o_names = pd.factorize(pdf[START])
    d_codes, _ = pd.factorize(pdf[END])
    targets = pdf.groupby(o_codes)["mobile_population"].first().reindex(range(len(o_names))).to_numpy(float)
    fitted = fit_matrix(o_codes, d_codes, pdf["trips"].to_numpy(float), targets)
    if fitted is None:
        return pd.DataFrame(columns=["city", "date", START, END, "trips"])
    return pd.DataFrame({"city": pdf["city"], "date": pdf["date"], START: pdf[START], END: pdf[END],
                         "trips": fitted})


def od_flow_balancing(od: DataFrame, mobile: DataFrame) -> DataFrame:
    """Balanced trips per city-date cell, for origins with positive mobile population."""
    targets = mobile.where(F.col("mobile_population") > 0).select("city", START, "mobile_population")
    cells = od.where(F.col("trips") > 0).join(targets, ["city", START], "inner")
    return cells.groupBy("city", "date").applyInPandas(_balance_group, OUTPUT_SCHEMA)
