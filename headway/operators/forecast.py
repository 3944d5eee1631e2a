"""Forecast many series in parallel: a piecewise linear trend plus Fourier seasonality, by penalised least squares."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lead,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from headway import sizing
from headway.functions.times import add_periods, clock_seconds, grain_seconds

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The period in days and the Fourier order of each seasonality.
SEASONALITIES = {"daily": (1.0, 4), "weekly": (7.0, 3), "yearly": (365.25, 10)}
FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Allow one trend changepoint per this many observations. None are placed in the last part of the history, whose
# slope is extrapolated.
_ENTRIES_PER_CHANGEPOINT = 28
_CHANGEPOINT_RANGE = 0.8
_CHANGEPOINT_PENALTY = 0.1
# Negligible, except that it resolves an underdetermined fit (fewer observations than terms) in favour of the mean.
_RIDGE_PENALTY = 1e-9
_EXCLUSION_PENALTY = 1e12
# Future prediction intervals come from backtesting the second half of the history, up to this many observations.
_MAX_BACKTEST_ENTRIES = 365
# Minimum number of observations per model term needed for that backtest.
_ENTRIES_PER_TERM = 4


def forecast_series(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    grain: str,
    periods: int,
    interval: float = 0.8,
    seasons: Sequence[str] = ("daily", "weekly"),
    max_bends: int = 25,
    floor: float = -np.inf,
) -> DataFrame:
    """Fit each series independently, extend it by `periods`, and add `yhat`, `yhat_lower` and `yhat_upper`.

    `df` has one row per series and period of `grain`, so a series' time span bounds the rows a task holds for it.
    `interval` is the coverage of the prediction intervals. In-sample intervals use leave-one-out errors, while
    out-of-sample intervals use rolling-origin forecast errors and widen with the horizon as those errors do.
    The last residual is carried forward to the extent that residuals persisted from those origins.
    `seasons` are modelled regardless of history length, as far as the grain resolves them. The trend has at most
    `max_bends` changepoints, and all predictions and bounds are clipped below at `floor`.
    """
    if periods < 0:
        raise ValueError("a forecast needs at least 0 periods")
    model = _ForecastModel(
        grain_seconds(grain) / 86_400, interval, seasons, max_bends, floor
    )

    is_last = lead(time).over(Window.partitionBy(*keys).orderBy(time)).isNull()
    history_df = df.where(col(time).isNotNull()).withColumn(
        "_ahead", when(is_last, periods).otherwise(0)
    )
    extended_df = history_df.withColumn("_step", explode(sequence(lit(0), "_ahead")))
    step = col("_step")
    step_time = add_periods(time, step, grain).cast(df.schema[time].dataType)
    series_df = _collect_series(
        extended_df.withColumns({time: step_time, value: when(step == 0, col(value))}),
        keys,
        time,
        value,
    )
    fitted_df = series_df.withColumn(
        "_fits", model.estimates(value, seen=size("_entries"), first=lit(0))
    )
    return _explode_forecasts(fitted_df, keys, time, value).drop("_place")


def backtest_series(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    grain: str,
    periods: int,
    every: int,
    least_history: int,
    **model_options,
) -> DataFrame:
    """Forecast `periods` steps from each rolling cutoff, with `model_options` as in `forecast_series`.

    Cutoffs are a positive multiple of `every` rows before a series' last row, and leave at least `least_history`
    training rows. Each output row has the `cutoff`, the one-based `horizon`, the time, the actual value and the
    forecast columns. No value after a cutoff leaks into its fit. Cutoffs are fitted in parallel, so even a single
    series uses many tasks.
    """
    if min(periods, every, least_history) < 1:
        raise ValueError(
            "a backtest needs a horizon, a spacing and a history of at least 1"
        )
    model = _ForecastModel(grain_seconds(grain) / 86_400, **model_options)
    train_size = col("_seen")
    last_cutoff = size("_entries") - every
    cutoffs = explode(
        when(
            last_cutoff >= least_history,
            sequence(last_cutoff, lit(least_history), lit(-every)),
        )
    )
    folds_df = _collect_series(
        df.where(col(time).isNotNull()), keys, time, value
    ).withColumn("_seen", cutoffs)
    folds_df = folds_df.withColumn(
        "_entries", F.slice("_entries", 1, train_size + periods)
    )
    fitted_df = folds_df.repartition(
        sizing.get_shuffle_partitions(df.sparkSession), *keys, "_seen"
    ).select(
        *keys,
        element_at("_entries", train_size)[time].alias("cutoff"),
        model.estimates(value, train_size, first=train_size).alias("_fits"),
        F.slice("_entries", train_size + 1, periods).alias("_entries"),
    )
    forecasts_df = _explode_forecasts(fitted_df, [*keys, "cutoff"], time, value)
    return forecasts_df.withColumn("_place", col("_place") + 1).withColumnRenamed(
        "_place", "horizon"
    )


def backtest_accuracy(
    backtest_df: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the number of `forecasts`, interval `coverage`, `mean_width` and mean absolute error per horizon."""
    actual, (predicted, lower, upper) = col(value), map(col, FORECAST_COLUMNS)
    return (
        backtest_df.where((actual - predicted).isNotNull())
        .groupBy(*keys, "horizon")
        .agg(
            count("*").alias("forecasts"),
            avg(actual.between(lower, upper).cast("int")).alias("coverage"),
            avg(upper - lower).alias("mean_width"),
            avg(F.abs(actual - predicted)).alias("mae"),
        )
    )


def _collect_series(
    df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    entry = struct((clock_seconds(time) / 86_400).alias("_day"), time, value)
    return df.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("_entries"))


def _explode_forecasts(
    fitted_df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    exploded_df = fitted_df.select(
        *keys, posexplode(arrays_zip("_entries", "_fits")).alias("_place", "_row")
    )
    forecast_cols = (
        col("_row._fits")[i].alias(name) for i, name in enumerate(FORECAST_COLUMNS)
    )
    entry_cols = (col("_row._entries")[name].alias(name) for name in (time, value))
    return exploded_df.select(*keys, "_place", *entry_cols, *forecast_cols)


@dataclass(frozen=True)
class _ForecastModel:
    step_days: float
    interval: float = 0.8
    seasons: Sequence[str] = ("daily", "weekly")
    max_bends: int = 25
    floor: float = -np.inf

    def __post_init__(self) -> None:
        if not 0 < self.interval < 1:
            raise ValueError("a forecast needs an interval between 0 and 1")
        if unknown := set(self.seasons) - set(SEASONALITIES):
            raise ValueError(
                f"unknown seasons {sorted(unknown)}; choose from {', '.join(SEASONALITIES)}"
            )

    def estimates(self, value: str, seen: Column, first: Column) -> Column:
        """Train on the first `seen` of a row's `_entries`, and return `FORECAST_COLUMNS` from index `first` onwards."""

        @pandas_udf("array<array<double>>")
        def fit(
            days: pd.Series, values: pd.Series, start_indices: pd.Series
        ) -> pd.Series:
            padded = (
                np.append(np.asarray(v, float), np.full(len(d) - len(v), np.nan))
                for d, v in zip(days, values)
            )
            forecasts = (
                self._fit(np.asarray(d), v)[start:]
                for d, v, start in zip(days, padded, start_indices)
            )
            return pd.Series(
                [forecast.tolist() for forecast in forecasts], dtype=object
            )

        return fit(
            col("_entries._day"),
            F.slice(col("_entries")[value].cast("array<double>"), 1, seen),
            first,
        )

    def _fit(self, days: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the prediction, lower bound and upper bound for each of `days`. NaN marks unobserved `values`."""
        observed = np.isfinite(values)
        if not observed.any():
            return np.full((len(days), 3), None)
        scaled_time = (days - days[observed][0]) / max(
            np.ptp(days[observed]), self.step_days
        )
        changepoints = np.linspace(
            0,
            _CHANGEPOINT_RANGE,
            min(observed.sum() // _ENTRIES_PER_CHANGEPOINT, self.max_bends) + 1,
        )[1:]
        design = self._design(days, scaled_time, changepoints)

        penalties = np.array(
            [_CHANGEPOINT_PENALTY] * len(changepoints)
            + [0]
            + [_RIDGE_PENALTY] * (design.shape[1] - len(changepoints) - 1)
        )
        pseudoinverse = np.linalg.pinv(
            np.vstack([design[observed], np.diag(np.sqrt(penalties))])
        )[:, : observed.sum()]
        yhat = design @ (pseudoinverse @ values[observed])
        leverage = np.minimum((design[observed] * pseudoinverse.T).sum(axis=1), 0.99)
        leave_one_out_errors = (values - yhat)[observed] / (1 - leverage)
        margins = np.tile(self._margins(leave_one_out_errors), (len(days), 1))

        if periods := observed[::-1].argmax():
            errors = leave_one_out_errors[:, None]
            if observed.sum() >= _ENTRIES_PER_TERM * design.shape[1]:
                errors, origin_residuals = _rolling_origin_errors(
                    design[observed],
                    values[observed],
                    scaled_time[observed],
                    changepoints,
                    penalties,
                    periods,
                )
                persistence = np.clip(
                    (errors * origin_residuals).sum(axis=0)
                    / ((origin_residuals**2).sum(axis=0) + _RIDGE_PENALTY),
                    0,
                    1,
                )
                yhat[-periods:][: len(persistence)] += (
                    persistence * (values - yhat)[-periods - 1]
                )
                errors = errors - persistence * origin_residuals
            scales = _horizon_error_scales(
                errors, periods, least_growth=1 / observed.sum()
            )
            margins[-periods:] = np.outer(
                scales, self._margins(errors / scales[: errors.shape[1]])
            )
        return np.maximum(yhat[:, None] + margins, self.floor)

    def _design(
        self, days: np.ndarray, scaled_time: np.ndarray, changepoints: np.ndarray
    ) -> np.ndarray:
        terms = [
            np.maximum(scaled_time - changepoint, 0) for changepoint in changepoints
        ] + [np.ones_like(days), scaled_time]
        for period, fourier_order in map(SEASONALITIES.get, self.seasons):
            # Nyquist limit: a harmonic needs more than two samples per cycle to be resolved.
            cycles = [
                period / k
                for k in range(1, fourier_order + 1)
                if period / k > 2 * self.step_days
            ]
            terms += [
                basis_func(2 * np.pi * days / cycle)
                for cycle in cycles
                for basis_func in (np.sin, np.cos)
            ]
        return np.column_stack(terms)

    def _margins(self, errors: np.ndarray) -> list[float]:
        lower, upper = np.quantile(
            errors, [(1 - self.interval) / 2, (1 + self.interval) / 2]
        )
        return [0.0, min(lower, 0.0), max(upper, 0.0)]


def _rolling_origin_errors(
    design: np.ndarray,
    values: np.ndarray,
    scaled_time: np.ndarray,
    changepoints: np.ndarray,
    penalties: np.ndarray,
    periods: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling-origin forecast error for each recent observation (row) and horizon (column).

    Also return each fit's residual at its origin, the last training observation. Each observation adds one term to
    the normal equations, so cumulative sums give the equations for all origins.
    """
    num_observations, num_terms = design.shape
    horizons = np.arange(1, min(periods, num_observations // 4) + 1)
    targets = np.arange(
        num_observations - min(num_observations // 2, _MAX_BACKTEST_ENTRIES),
        num_observations,
    )
    start = targets[0] - horizons[-1]
    initial_design = design[:start]
    rolling_design = design[start:]
    gram_matrices = initial_design.T @ initial_design + np.cumsum(
        rolling_design[:, :, None] * rolling_design[:, None, :], axis=0
    )
    moments = initial_design.T @ values[:start] + np.cumsum(
        rolling_design * values[start:, None], axis=0
    )

    spans = scaled_time[start:, None]
    diagonals = np.tile(penalties, (len(rolling_design), 1))
    diagonals[:, : len(changepoints)] = np.where(
        changepoints <= _CHANGEPOINT_RANGE * spans,
        _CHANGEPOINT_PENALTY * spans**2,
        _EXCLUSION_PENALTY,
    )
    coefficients = np.linalg.solve(
        gram_matrices + diagonals[:, :, None] * np.eye(num_terms), moments[:, :, None]
    )[:, :, 0]
    origins = targets[:, None] - horizons - start
    errors = values[targets, None] - np.einsum(
        "tk,thk->th", design[targets], coefficients[origins]
    )
    return (
        errors,
        (values[start:] - (rolling_design * coefficients).sum(axis=1))[origins],
    )


def _horizon_error_scales(
    errors: np.ndarray, periods: int, least_growth: float
) -> np.ndarray:
    """Return each horizon's error scale relative to the first, assuming that variance grows linearly.

    Sampling noise can mask the growth in a single series, so `least_growth` sets a minimum rate that reflects the
    uncertainty of the estimated slope.
    """
    variances = (errors**2).mean(axis=0)
    growth = least_growth
    if len(variances) > 1 and variances[0] > 0:
        steps = np.arange(len(variances))
        growth = max(
            steps @ (variances / variances[0] - 1) / (steps @ steps), least_growth
        )
    return np.sqrt(1 + growth * np.arange(periods))
