"""Estimate additive model parameters for a single series. This code runs on the executors."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from pedalflow.forecasting.grouped import ColumnArrays
from pedalflow.forecasting.solvers import fit_sparse_posterior
from pedalflow.forecasting.spec import (
    CHANGEPOINT_RANGE,
    COVERAGE,
    HORIZON,
    MIN_TRAIN_DAYS,
    MIN_YEARLY_SPAN,
    TRIAL_SPACING_DAYS,
    YEAR_DAYS,
    ModelSpec,
)

EPOCH = date(1970, 1, 1)


class Term(NamedTuple):
    """Columns of the design matrix and the prior scale of their coefficients, in units of mean demand."""

    columns: np.ndarray
    prior: float | np.ndarray


def fit_specs(
    series: ColumnArrays, specs: Mapping[str, ModelSpec], regressors: Sequence[str]
) -> Iterator[dict]:
    """Yield one model row per named spec with enough training days. Unused regressors' parameters are 0."""
    defaults = {
        f"{name}_{suffix}": 0.0 for name in regressors for suffix in ("coef", "centre")
    }
    for variant, spec in specs.items():
        train_mask = (series["day"] < (spec.train_before - EPOCH).days) & ~np.isnan(
            series["y"]
        )
        if train_mask.sum() >= MIN_TRAIN_DAYS:
            regressor_values = {
                name: np.nan_to_num(series[name][train_mask])
                for name in spec.regressors
            }
            fit_args = (
                series["day"][train_mask],
                series["y"][train_mask],
                regressor_values,
                spec,
            )
            model = _fit(*fit_args) | {
                "misfit_share": _estimate_relative_misfit(*fit_args)
            }
            yield {"variant": variant} | defaults | model


def _estimate_relative_misfit(
    days: np.ndarray, y: np.ndarray, regressors: ColumnArrays, spec: ModelSpec
) -> float:
    """Estimate the extra standard deviation, relative to the trend level, needed to calibrate intervals.

    In-sample residuals understate forecast error: the model was fitted on those days, noise grows with
    demand, and every model is somewhat misspecified. Rolling-origin cross-validation within the training
    period therefore measures the error not explained by noise and trend uncertainty.
    """
    misfits = []
    for origin in days[-1] - TRIAL_SPACING_DAYS * np.arange(1, spec.trials + 1):
        train_mask, test_mask = days <= origin, (days > origin) & (
            days <= origin + HORIZON
        )
        if train_mask.sum() < TRIAL_SPACING_DAYS:
            break
        model = _fit(
            days[train_mask],
            y[train_mask],
            {name: values[train_mask] for name, values in regressors.items()},
            spec,
        )
        yhat, variance, level = _forecast(model, days, regressors)
        excess_variance = (
            (y - yhat) / NormalDist().inv_cdf(0.5 + COVERAGE / 2)
        ) ** 2 - variance
        misfits.extend((np.sqrt(excess_variance.clip(min=0)) / level)[test_mask])
    return np.quantile(misfits, COVERAGE) if misfits else 0.0


def _forecast(
    model: dict, days: np.ndarray, regressors: ColumnArrays
) -> tuple[np.ndarray, ...]:
    """Return a cross-validation model's prediction, variance and level, mirroring ``additive`` in NumPy."""
    t = days - (model["first_ds"] - EPOCH).days
    last_t = (model["last_ds"] - model["first_ds"]).days

    def compute_trend(elapsed_days: np.ndarray | int) -> np.ndarray:
        changepoint_effects = (
            cp["change"] * np.maximum(elapsed_days - cp["day"], 0)
            for cp in model["bends"]
        )
        return model["level"] + model["slope"] * elapsed_days + sum(changepoint_effects)

    yhat = compute_trend(t) + model["weekday_effects"][(days + EPOCH.weekday()) % 7]
    for harmonic in model["yearly_waves"]:
        yhat += harmonic["amplitude"] * np.cos(
            harmonic["cycles"] * days * 2 * np.pi / YEAR_DAYS - harmonic["phase"]
        )
    for name, values in regressors.items():
        yhat += model.get(f"{name}_coef", 0) * (values - model.get(f"{name}_centre", 0))
    days_ahead = np.maximum(t - last_t, 0.0)
    trend_variance = (model["slope_std"] * days_ahead) ** 2 + model[
        "slope_drift"
    ] * days_ahead**3 / 3
    return (
        yhat,
        model["noise_std"] ** 2 + trend_variance,
        np.maximum(compute_trend(t), max(compute_trend(last_t), 1)),
    )


def _fit(
    days: np.ndarray, y: np.ndarray, regressors: ColumnArrays, spec: ModelSpec
) -> dict:
    """Compute maximum a posteriori (MAP) coefficient estimates, in units of hires and days."""
    t = (days - days[0]).astype(float)
    last_knot = min(CHANGEPOINT_RANGE * t[-1], t[int(CHANGEPOINT_RANGE * (len(t) - 1))])
    knots = np.linspace(0, last_knot, min(spec.changepoints, len(t) - 2) + 1)[1:]
    weekly = np.arange(1, spec.weekly_harmonics + 1)
    yearly = np.arange(1, spec.yearly_harmonics + 1 if t[-1] >= MIN_YEARLY_SPAN else 1)
    scales = {
        name: _get_centre_and_scale(values)
        for name, values in regressors.items()
        if np.ptp(values) > 0
    }
    terms = {
        "level": Term(np.ones((len(t), 1)), np.inf),
        "slope": Term(t[:, None], spec.slope_prior / YEAR_DAYS),
        "bends": Term(
            np.maximum(t[:, None] - knots, 0), spec.changepoint_prior / YEAR_DAYS
        ),
        "weekly": Term(_build_fourier_terms(days / 7, weekly), spec.effect_prior),
        "yearly": Term(
            _build_fourier_terms(days / YEAR_DAYS, yearly),
            spec.effect_prior / np.tile(yearly, 2),
        ),
    }
    for name, (centre, scale) in scales.items():
        terms[f"{name}_coef"] = Term(
            regressors[name][:, None] - centre, spec.effect_prior / scale
        )

    design = np.hstack([term.columns for term in terms.values()])
    priors = np.concatenate(
        [np.broadcast_to(term.prior, term.columns.shape[1]) for term in terms.values()]
    )
    term_labels = np.repeat(
        list(terms), [term.columns.shape[1] for term in terms.values()]
    )
    beta, covariance, noise_std = fit_sparse_posterior(
        design, y, priors, term_labels == "bends"
    )
    coefs = {name: beta[term_labels == name] for name in terms}
    slope_mask = np.isin(term_labels, ["slope", "bends"])
    return {
        "train_days": len(y),
        "first_ds": EPOCH + timedelta(int(days[0])),
        "last_ds": EPOCH + timedelta(int(days[-1])),
        "y_mean": y.mean(),
        "y_std": y.std(),
        "train_rmse": np.sqrt(np.mean((y - design @ beta) ** 2)),
        "noise_std": noise_std,
        "level": coefs["level"][0],
        "slope": coefs["slope"][0],
        "slope_std": np.sqrt(max(slope_mask @ covariance @ slope_mask, 0)),
        "slope_drift": coefs["bends"] @ coefs["bends"] / max(last_knot, 1),
        "bends": [
            {"day": day, "change": delta}
            for day, delta in zip(knots, coefs["bends"])
            if delta
        ],
        "weekday_effects": _build_fourier_terms(
            (np.arange(7) - EPOCH.weekday()) / 7, weekly
        )
        @ coefs["weekly"],
        "yearly_waves": _to_amplitude_phase(yearly, coefs["yearly"]),
        **{f"{name}_coef": coefs[f"{name}_coef"][0] for name in scales},
        **{f"{name}_centre": centre for name, (centre, _) in scales.items()},
    }


def _get_centre_and_scale(values: np.ndarray) -> tuple[float, float]:
    """Return the mean and standard deviation, or (0, 1) for a binary flag so its effect is 0 when unset."""
    return (
        (0.0, 1.0)
        if ((values == 0) | (values == 1)).all()
        else (values.mean(), values.std())
    )


def _build_fourier_terms(periods: np.ndarray, harmonics: np.ndarray) -> np.ndarray:
    """Build Fourier terms for the given harmonics: sine columns followed by cosine columns."""
    angles = 2 * np.pi * np.outer(periods % 1, harmonics)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _to_amplitude_phase(harmonics: np.ndarray, coefficients: np.ndarray) -> list[dict]:
    """Convert ``_build_fourier_terms`` coefficients to amplitude-phase form, halving the evaluation cost."""
    return [
        {
            "cycles": cycles,
            "amplitude": np.hypot(sine, cosine),
            "phase": np.arctan2(sine, cosine),
        }
        for cycles, sine, cosine in zip(harmonics, *np.split(coefficients, 2))
    ]
