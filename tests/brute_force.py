"""Brute-force reference implementations of statistics that cannot be expressed in SQL."""

import itertools
import math

import numpy as np
import pandas as pd

from curbpulse.schema import MEASURES, PICKUP, SERIES


def read_series_values(
    data_dir: str, column: str = "passenger_demand"
) -> dict[int, pd.Series]:
    """Return the non-null values of each series, indexed and sorted by timestamp."""
    pdf = pd.read_parquet(f"{data_dir}/hourly_series.parquet")
    return {
        series_id: group.dropna(subset=[PICKUP, column])
        .set_index(PICKUP)[column]
        .sort_index()
        .astype(float)
        for series_id, group in pdf.groupby(SERIES)
    }


def acf(values: np.ndarray, lag: int) -> float | None:
    centred = values - values.mean()
    return (
        centred[lag:] @ centred[: len(values) - lag] / (centred @ centred)
        if np.ptp(values)
        else None
    )


def _fit_adf_regression(
    values: np.ndarray, lag: int, num_obs: int
) -> tuple[float, float] | None:
    """Fit the last ``num_obs`` differences and return the residual sum of squares and the lagged level's t-statistic."""
    diffs = np.diff(values)
    indices = range(len(diffs) - num_obs, len(diffs))
    design = np.array(
        [
            [values[t], 1, *(diffs[t - offset] for offset in range(1, lag + 1))]
            for t in indices
        ]
    )
    target = diffs[-num_obs:]
    if np.linalg.matrix_rank(np.column_stack([design, target])) <= design.shape[1]:
        return None
    pseudoinverse = np.linalg.pinv(design)
    coefficients = pseudoinverse @ target
    rss = np.sum((target - design @ coefficients) ** 2)
    return rss, coefficients[0] / math.sqrt(
        rss / (num_obs - design.shape[1]) * pseudoinverse[0] @ pseudoinverse[0]
    )


def adf(values: np.ndarray) -> tuple[float, int] | tuple[None, None]:
    """Return the augmented Dickey-Fuller statistic and AIC-selected lag, fitting one regression per candidate lag."""
    n = len(values)
    if n < 4:
        return None, None
    values = values - np.median(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    num_obs = n - max_lag - 1
    fits = [_fit_adf_regression(values, lag, num_obs) for lag in range(max_lag + 1)]
    if None in fits:
        return None, None
    lag = int(
        np.argmin(
            [
                num_obs * math.log(rss / num_obs) + 2 * lag
                for lag, (rss, _) in enumerate(fits)
            ]
        )
    )
    return _fit_adf_regression(values, lag, n - lag - 1)[1], lag


def find_differencing_order(values: np.ndarray) -> tuple[str, int, float | None]:
    for order in range(3):
        stat, _ = adf(np.diff(values, order))
        if stat is None:
            return "untestable", order, None
        if stat < -2.8616:
            return "stationary", order, stat
    return "not_stationary", order, stat


def study(values: pd.Series) -> tuple:
    """Compute the analysis job's expected summary row for one series."""
    n = len(values)
    linear_fit = (
        np.polyfit(values.index.hour, values, 1)
        if values.index.hour.nunique() > 1
        else (None, None)
    )
    return (
        n,
        *linear_fit,
        values.resample("W").sum(min_count=1).idxmax().date() if n else None,
        *((values[-24:].mean(), values[-24:].std()) if n >= 24 else (None, None)),
        acf(values.to_numpy(), 24) if n > 24 else None,
        adf(values.to_numpy())[0],
    )


def find_outliers_iteratively(pdf: pd.DataFrame) -> dict:
    """Map each row label to the iteration and measure whose IQR filter removes it, or ``(None, None)`` if retained."""
    removed_by = dict.fromkeys(pdf.index, (None, None))
    for iteration in itertools.count(1):
        previous_count = len(pdf)
        for measure in MEASURES:
            q1, q3 = pdf[measure].quantile([0.25, 0.75])
            is_inlier = pdf[measure].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            removed_by |= dict.fromkeys(pdf.index[~is_inlier], (iteration, measure))
            pdf = pdf[is_inlier]
        if len(pdf) == previous_count:
            return removed_by


def compute_daily_profiles(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return each hour's share of daily demand for every complete day of each series."""
    return {
        (series_id, day): (hourly_demand / hourly_demand.sum()).to_numpy()
        for series_id, values in read_series_values(data_dir, "taxi_demand").items()
        for day, hourly_demand in values[
            values.index == values.index.floor("h")
        ].groupby(lambda ts: ts.date())
        if len(hourly_demand) == 24 and hourly_demand.sum() > 0
    }
