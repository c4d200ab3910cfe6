"""The small optimisers that run inside tasks, each on one series of at most a row per day.

One that runs out of steps warns in the executor's log and returns its best so far, so that a single series
cannot fail the fit of all others.
"""

import warnings

import numpy as np

LASSO_STEPS_PER_COLUMN = 100
NEWTON_STEPS = 200


def solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimise ``b'Gb / 2 - m'b + sum(penalty * |b|)`` exactly, by an active-set method.

    Neighbouring hinge columns are almost collinear, which makes coordinate descent crawl. Here each step
    solves for the active coefficients under fixed signs, then either drops the first one that would change
    sign or admits the one that gains most.
    """
    # The slight ridge keeps exactly collinear columns solvable.
    gram = gram + np.diag(1e-12 * np.diag(gram) * (penalty > 0))
    active = penalty == 0
    beta = np.zeros(len(moment))
    sign = np.zeros(len(moment))
    for _ in range(LASSO_STEPS_PER_COLUMN * len(moment)):
        target = np.zeros(len(moment))
        target[active] = np.linalg.solve(
            gram[active][:, active], (moment - penalty * sign)[active]
        )
        crossing = np.flatnonzero(target * sign < 0)
        if crossing.size:
            reach = beta[crossing] / (beta[crossing] - target[crossing])
            dropped = crossing[reach.argmin()]
            beta += reach.min() * (target - beta)
            beta[dropped], sign[dropped], active[dropped] = 0, 0, False
            continue
        beta = target
        pull = moment - gram @ beta
        gain = np.where(active, 0, np.abs(pull) - penalty * (1 + 1e-7))
        admitted = gain.argmax()
        if gain[admitted] <= 0:
            return beta
        sign[admitted], active[admitted] = np.sign(pull[admitted]), True
    warnings.warn(
        "The sparse fit ran out of steps before it was optimal.", stacklevel=2
    )
    return beta


def fit_sparse_posterior(
    design: np.ndarray, y: np.ndarray, priors: np.ndarray, is_sparse: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """The most probable coefficients of a linear model, their covariance and the deviation of its noise.

    The first column must be the intercept, and ``priors`` are relative to the mean size of ``y``. A fit with
    Gaussian priors throughout estimates the noise, which sets the weight of the priors against the data. The
    final fit then gives the sparse columns a Laplace prior.

    That prior's weight falls with the square of the noise, so in a busy, steady series it would let chance
    pick columns. The penalty is therefore never less than the pull that noise alone exerts on such a column.
    """
    if y.min() == y.max():
        return np.eye(len(priors))[0] * y[0], np.zeros((len(priors), len(priors))), 0.0
    gram = design.T @ design
    moment = design.T @ y
    priors = priors * np.abs(y).mean()
    precision = 1 / np.where(is_sparse, 2 * priors**2, priors**2)
    variance = y.var(ddof=1)
    for _ in range(2):
        inverse = np.linalg.inv(gram + np.diag(variance * precision))
        residuals = y - design @ (inverse @ moment)
        free_rows = len(y) - np.sum(inverse * gram)
        variance = max(residuals @ residuals / max(free_rows, 1e-6), 1e-8 * y.var())
    gram = gram + np.diag(np.where(is_sparse, 0, variance * precision))
    chance_pull = np.sqrt(variance * _mean_squared_residual_norm(gram, is_sparse))
    penalty = np.where(is_sparse, np.maximum(variance / priors, chance_pull), 0)
    return solve_lasso(gram, moment, penalty), variance * inverse, np.sqrt(variance)


def poisson(
    features: np.ndarray, counts: np.ndarray, exposure: np.ndarray | float = 1.0
) -> np.ndarray:
    """The intercept and slopes of a log-linear count model, with a unit ridge penalty on the slopes.

    Newton's method from the flat model; a step is halved until it lowers the loss.
    """
    design = np.column_stack([np.ones(len(counts)), features])
    ridge = np.r_[0.0, np.ones(features.shape[1])]
    beta = np.r_[np.log(counts.mean() / np.mean(exposure)), np.zeros(features.shape[1])]
    for _ in range(NEWTON_STEPS):
        expected = exposure * np.exp(design @ beta)
        gradient = design.T @ (expected - counts) + ridge * beta
        step = -np.linalg.solve(
            (design.T * expected) @ design + np.diag(ridge), gradient
        )
        # Within a change of 0.5 in every log rate, the quadratic model is close enough to be trusted.
        while np.abs(change := design @ step).max() > 0.5:
            with np.errstate(over="ignore", invalid="ignore"):
                rise = (
                    expected @ np.expm1(change)
                    - counts @ change
                    + (ridge * step) @ (beta + step / 2)
                )
            if rise < 0:
                break
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-10:
            return beta
    warnings.warn("The count model ran out of steps before it converged.", stacklevel=2)
    return beta


def _mean_squared_residual_norm(gram: np.ndarray, chosen: np.ndarray) -> float:
    """The mean squared length of the chosen columns once all other columns are regressed out of them."""
    if not chosen.any():
        return 0.0
    shared = gram[~chosen][:, chosen]
    explained = np.sum(
        shared * np.linalg.solve(gram[~chosen][:, ~chosen], shared), axis=0
    )
    return max(np.mean(np.diag(gram)[chosen] - explained), 0.0)
