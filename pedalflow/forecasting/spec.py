"""Additive demand model configuration and backtest defaults."""

from dataclasses import dataclass
from datetime import date

from pedalflow.schemas import REGRESSORS

# First holdout date of a backtest, and the forecast horizon in days.
CUTOFF = date(2022, 1, 1)
HORIZON = 250

YEAR_DAYS = 365.25
MIN_TRAIN_DAYS = 2
# Minimum days between the first and last training date to fit yearly seasonality.
MIN_YEARLY_SPAN = 730
# Restrict changepoints to this leading fraction of the history so the final slope is estimated from the rest.
CHANGEPOINT_RANGE = 0.8
# Target coverage of prediction intervals.
COVERAGE = 0.8
# Days between calibration forecast origins; also the minimum training length for each.
TRIAL_SPACING_DAYS = 90


@dataclass(frozen=True)
class ModelSpec:
    """Terms and prior scales of an additive model.

    Priors are relative to the series' mean demand, so the same settings suit high- and low-volume series,
    and a short series shrinks towards its mean instead of extrapolating noise.

    Attributes:
        regressors: Columns with a linear effect. A regressor that is constant in a series gets a zero coefficient.
        changepoints: Number of evenly spaced candidate trend changepoints.
        weekly_harmonics: Fourier order of the weekly seasonality, at most 3.
        yearly_harmonics: Fourier order of the yearly seasonality.
        train_before: Rows on or after this date are excluded from training.
        slope_prior: Standard deviation of the initial annual growth.
        changepoint_prior: Laplace scale of each change in annual growth.
        effect_prior: Standard deviation of a weekly term, of the first yearly harmonic (scaled by 1/k for
            the k-th), and of the effect of a binary flag or one standard deviation of any other regressor.
        trials: Number of forecasts from earlier training quarters whose errors calibrate the interval width.
            Each requires an extra fit, so use 0 when intervals are not needed.
    """

    regressors: tuple[str, ...] = REGRESSORS
    changepoints: int = 25
    weekly_harmonics: int = 3
    yearly_harmonics: int = 10
    train_before: date = date.max
    slope_prior: float = 0.3
    changepoint_prior: float = 0.1
    effect_prior: float = 0.2
    trials: int = 4

    def __post_init__(self) -> None:
        counts = (
            self.changepoints,
            self.weekly_harmonics,
            self.yearly_harmonics,
            self.trials,
        )
        if min(counts) < 0 or self.weekly_harmonics > 3:
            raise ValueError(
                "Counts of terms cannot be negative, and a week has at most 3 harmonics."
            )
        if min(self.slope_prior, self.changepoint_prior, self.effect_prior) <= 0:
            raise ValueError("Priors must be positive.")

    @property
    def components(self) -> list[str]:
        """Names of the component columns that sum to ``yhat``."""
        return [
            "trend",
            "weekly",
            "yearly",
            *(f"{name}_effect" for name in self.regressors),
        ]
