"""Poisson regression of doses on specialty, age band and period, fitted to aggregated totals."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wardlens.stats.counts import PERIODS

MAX_STEPS = 200
_TOLERANCE = 1e-11

# Relative tolerance for detecting flat directions of the likelihood despite floating-point error.
_FLAT_TOLERANCE = 1e-13


def estimate_period_rate_ratio(cells: pd.DataFrame) -> float | None:
    """Return the maximum-likelihood after/before rate ratio, or ``None`` if there is no unique, finite estimate.

    ``cells`` contains the doses and hospital days of each period per ``tfc_name`` and ``age_band``.
    """
    specialty_idx, band_idx = (
        pd.factorize(cells[name], use_na_sentinel=False)[0]
        for name in ("tfc_name", "age_band")
    )
    doses, days = np.zeros(
        (2, specialty_idx.max() + 1, band_idx.max() + 1, len(PERIODS))
    )
    doses[specialty_idx, band_idx] = cells[[f"doses_{period}" for period in PERIODS]]
    days[specialty_idx, band_idx] = cells[[f"days_{period}" for period in PERIODS]]

    # Drop levels with no doses: a factor of 0 fits them exactly, so they carry no information about the ratio.
    informative_idx = np.ix_(doses.any(axis=(1, 2)), doses.any(axis=(0, 2)))
    doses, days = doses[informative_idx], days[informative_idx]
    if not doses.size or any(
        _is_ratio_unbounded(doses, days, direction) for direction in (1, -1)
    ):
        return None
    return float(np.exp(_fit_log_ratio(doses, days)))


def _is_ratio_unbounded(doses: np.ndarray, days: np.ndarray, direction: int) -> bool:
    """Return whether the log ratio can diverge in ``direction`` without decreasing the likelihood.

    This happens when the other factors can offset the change exactly in every cell with doses, and offset or
    exceed it in every cell without. These conditions are difference constraints between specialties and age
    bands, which are feasible unless the constraint graph has a negative cycle.
    """
    shift = direction * np.arange(len(PERIODS))
    band_to_specialty = np.where(days > 0, -shift, np.inf).min(axis=2)
    specialty_to_band = np.where(doses > 0, shift, np.inf).min(axis=2)
    distance = (band_to_specialty[:, :, None] + specialty_to_band[:, None, :]).min(
        axis=0
    )
    for via in range(len(distance)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via], :])
    return bool((distance.diagonal() >= 0).all())


def _fit_log_ratio(doses: np.ndarray, days: np.ndarray) -> float:
    """Fit the log ratio by Newton's method on the age and period terms, profiling out specialty in closed form."""
    num_bands = doses.shape[1]
    design = np.c_[
        np.repeat(np.eye(num_bands)[:, 1:], len(PERIODS), axis=0),
        np.tile(np.arange(len(PERIODS)), num_bands),
    ]
    doses, days = doses.reshape(len(doses), -1), days.reshape(len(days), -1)

    def compute_cell_probs(coefficients: np.ndarray) -> np.ndarray:
        exposure = days * np.exp(design @ coefficients)
        return exposure / exposure.sum(axis=1, keepdims=True)

    def log_likelihood(coefficients: np.ndarray) -> float:
        return doses[doses > 0] @ np.log(compute_cell_probs(coefficients)[doses > 0])

    coefficients = np.zeros(num_bands)
    for _ in range(MAX_STEPS):
        cell_probs = compute_cell_probs(coefficients)
        fitted = doses.sum(axis=1, keepdims=True) * cell_probs
        centred_design = design[None] - (cell_probs @ design)[:, None]
        fisher_information = np.einsum(
            "sc,sci,scj->ij", fitted, centred_design, centred_design
        )
        step = np.linalg.lstsq(
            fisher_information,
            (doses - fitted).sum(axis=0) @ design,
            rcond=_FLAT_TOLERANCE,
        )[0]
        step /= max(1.0, np.abs(step).max())
        while log_likelihood(coefficients + step) < log_likelihood(coefficients) * (
            1 + _FLAT_TOLERANCE
        ):
            step /= 2
        coefficients = coefficients + step
        if np.abs(step).max() < _TOLERANCE:
            return coefficients[-1]
    raise ArithmeticError(f"The Poisson fit did not converge in {MAX_STEPS} steps")
