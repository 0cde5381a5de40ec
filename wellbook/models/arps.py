"""Least-squares fits of Arps' hyperbolic decline, vectorised over the wells of an Arrow batch.

With ``c = b * di`` the curve is ``ln q = ln qi - ln(1 + c t) / b``. For a fixed ``c`` this is a
linear regression whose optimal bounded slope has a closed form. Only ``c`` needs to be searched:
first with a grid search, then by repeatedly halving the step around the best point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

DI_RANGE = (0.001, 2.0)
B_RANGE = (0.1, 2.0)
FIT_SCHEMA = "qi double, di double, b double, error_log double"

_GRID_POINTS = 25
_REFINEMENTS = 10


def fit_curves(points: pa.Array) -> pa.Array:
    """Fit a decline curve to each well and return one ``FIT_SCHEMA`` struct per well.

    ``points`` holds a list of ``month`` and ``prod_pet`` structs per well. Each list must start at
    the peak and contain only positive volumes.
    """
    sizes = points.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    flat_points = points.flatten()
    months = flat_points.field("month").to_numpy().astype(float)
    t = months - np.repeat(months[starts], sizes)
    log_rate = np.log(flat_points.field("prod_pet").to_numpy())

    def mean_per_well(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts) / sizes

    mean_y = mean_per_well(log_rate)
    y = log_rate - np.repeat(mean_y, sizes)
    variance_y = mean_per_well(y * y)

    def fit_line(log_c: np.ndarray) -> np.ndarray:
        """Return rows of MSE, ``log_c``, ``1 / b`` and ``ln qi``, with one column per well."""
        c = np.exp(log_c)
        x = np.log1p(np.repeat(c, sizes) * t)
        mean_x = mean_per_well(x)
        covariance = mean_per_well(x * y)
        variance_x = np.maximum(mean_per_well(x * x) - mean_x**2, 1e-30)
        min_slope = np.maximum(1 / B_RANGE[1], DI_RANGE[0] / c)
        max_slope = np.minimum(1 / B_RANGE[0], DI_RANGE[1] / c)
        slope = np.clip(-covariance / variance_x, min_slope, max_slope)
        mse = variance_y + 2 * slope * covariance + slope**2 * variance_x
        return np.stack([mse, log_c, slope, mean_y + slope * mean_x])

    def select_best_fit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(right[0] < left[0], right, left)

    bounds = np.log(np.multiply(DI_RANGE, B_RANGE))
    grid, step = np.linspace(*bounds, _GRID_POINTS, retstep=True)
    best_fit = fit_line(np.full(len(sizes), grid[0]))
    for log_c in grid[1:]:
        best_fit = select_best_fit(best_fit, fit_line(np.full(len(sizes), log_c)))
    for _ in range(_REFINEMENTS):
        step /= 2
        lower_fit, upper_fit = (
            fit_line(np.clip(best_fit[1] + sign * step, *bounds)) for sign in (-1, 1)
        )
        best_fit = select_best_fit(best_fit, select_best_fit(lower_fit, upper_fit))

    mse, log_c, slope, log_qi = best_fit
    columns = {
        "qi": np.exp(log_qi),
        "di": np.clip(np.exp(log_c) * slope, *DI_RANGE),
        "b": np.clip(1 / slope, *B_RANGE),
        "error_log": np.sqrt(np.maximum(mse, 0)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
