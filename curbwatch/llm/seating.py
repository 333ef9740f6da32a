"""Gibbs sampling steps for Pitman-Yor seating arrangements (Chinese restaurant process).

Predictions depend on a seating arrangement only through the table count of each dish. With discount ``d`` and strength
``s``, the arrangements of a restaurant that seat ``c_w`` customers of each dish ``w`` at ``t_w`` tables have total weight

    d^t * Gamma(s/d + t) / Gamma(s/d) * Gamma(s) / Gamma(s + c) * product of S(c_w, t_w) * parent(w)^t_w

where ``c`` and ``t`` are the totals and ``S`` are generalised Stirling numbers (Teh, 2006). Only ``Gamma(s/d + t)``
couples the dishes. Given an auxiliary Gamma variable with that shape, each dish can be resampled independently, so even
the largest restaurant can be distributed across many tasks.
"""

from functools import cache
from math import lgamma

import numpy as np

from curbwatch.llm.arrays import block_slices, lengths_to_offsets, positions_in_runs

# Candidate strengths for the context restaurants, with a uniform prior.
STRENGTH_GRID = 2.0 ** np.arange(-2, 17)
# Stirling numbers are tabulated up to this many customers; larger counts use a saddle-point approximation.
_STIRLING_TABLE_SIZE = 1024
# Above _FEW_CUSTOMERS customers, a dish's table count is only sampled within _REACH standard deviations of the mode.
_FEW_CUSTOMERS, _REACH = 16, 7
_OPTIONS_PER_BLOCK = 2**17


def sample_auxiliary_weights(
    n_tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable. Multiplying it by a dish's parent probability gives the table weight."""
    return discount * rng.gamma(strength / discount + n_tables)


def draw_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``S(customers, t) * weight^t``."""
    tables = np.minimum(customers, 1)
    resample_idx = np.flatnonzero(customers > 1)
    customers = customers[resample_idx]
    log_weights = np.log(np.maximum(weights[resample_idx], np.finfo(float).tiny))
    min_tables = np.ones_like(customers)
    max_tables = customers.copy()
    large_idx = np.flatnonzero(customers > _FEW_CUSTOMERS)
    modes = _most_likely_table_counts(
        customers[large_idx], log_weights[large_idx], discount
    )
    radius = (_REACH * (np.sqrt(modes) + 1)).astype(int)
    min_tables[large_idx], max_tables[large_idx] = np.maximum(
        modes - radius, 1
    ), np.minimum(modes + radius, customers[large_idx])

    n_candidates = max_tables - min_tables + 1
    for block in block_slices(n_candidates, _OPTIONS_PER_BLOCK):
        sizes = n_candidates[block]
        offsets = lengths_to_offsets(sizes)
        dish_idx = np.repeat(np.arange(block.start, block.stop), sizes)
        candidates = min_tables[dish_idx] + positions_in_runs(sizes)
        log_ratios = (
            log_stirling_ratio(
                customers[dish_idx], np.maximum(candidates - 1, 1), discount
            )
            + log_weights[dish_idx]
        )
        log_probs = np.cumsum(log_ratios)
        relative_probs = np.exp(
            log_probs - np.repeat(np.maximum.reduceat(log_probs, offsets[:-1]), sizes)
        )
        cumulative = np.append(0, np.cumsum(relative_probs))
        sampled_idx = (
            np.searchsorted(
                cumulative,
                rng.uniform(cumulative[offsets[:-1]], cumulative[offsets[1:]]),
                "right",
            )
            - 1
        )
        tables[resample_idx[block]] = candidates[
            np.minimum(sampled_idx, offsets[1:] - 1)
        ]
    return tables


def strength_log_likelihood(
    n_customers: np.ndarray, n_tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of the seating arrangements for each value in ``STRENGTH_GRID``, up to a constant."""

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths, counts = np.unique(lengths, return_counts=True)
        return (
            np.array(
                [
                    [lgamma(base + n) - lgamma(base) for n in lengths.tolist()]
                    for base in bases
                ]
            )
            @ counts
        )

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, n_tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, n_customers)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def log_stirling_ratio(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log of ``S(customers, tables + 1) / S(customers, tables)``, for ``1 <= tables < customers``."""
    log_ratios = _tabulate_stirling_ratios(discount)[
        np.minimum(customers, _STIRLING_TABLE_SIZE),
        np.minimum(tables, _STIRLING_TABLE_SIZE - 1),
    ]
    large_idx = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
    log_ratios[large_idx] = np.log(
        np.interp(
            tables[large_idx] / customers[large_idx], *_saddle_point_curve(discount)
        )
        / tables[large_idx]
    )
    return log_ratios


def _most_likely_table_counts(
    customers: np.ndarray, log_weights: np.ndarray, discount: float
) -> np.ndarray:
    """Find the mode of each dish's table count by binary search, which works because the distribution is log-concave."""
    low = np.ones_like(customers)
    high = customers.copy()
    while len(active_idx := np.flatnonzero(low < high)):
        mid = (low[active_idx] + high[active_idx]) // 2
        is_increasing = (
            log_stirling_ratio(customers[active_idx], mid, discount)
            + log_weights[active_idx]
            > 0
        )
        low[active_idx[is_increasing]], high[active_idx[~is_increasing]] = (
            mid[is_increasing] + 1,
            mid[~is_increasing],
        )
    return low


@cache
def _tabulate_stirling_ratios(discount: float) -> np.ndarray:
    """Tabulate log Stirling ratios using the recurrence ``S(c + 1, t) = S(c, t - 1) + (c - t * d) * S(c, t)``."""
    log_ratios = np.zeros((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE))
    log_stirling = np.zeros(1)
    for n_customers in range(1, _STIRLING_TABLE_SIZE):
        existing_table_term = log_stirling + np.log(
            n_customers - discount * np.arange(1, n_customers + 1)
        )
        log_stirling = np.logaddexp(
            np.append(-np.inf, log_stirling), np.append(existing_table_term, -np.inf)
        )
        log_ratios[n_customers + 1, 1 : n_customers + 1] = np.diff(log_stirling)
    return log_ratios


@cache
def _saddle_point_curve(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a grid of tables-per-customer values and the limit of ``tables`` times the Stirling ratio at each.

    ``S(c, t)`` is ``c! / t!`` times the coefficient of ``z^c`` in ``f(z)^t``, where ``f(z) = (1 - (1 - z)^d) / d``. At
    the saddle point ``t / c = f / (z f')``, and one more table multiplies the coefficient by ``f``.
    """
    log_one_minus_z = -np.logaddexp(0, np.linspace(-20, 30 / (1 - discount), 2**14))
    f = -np.expm1(discount * log_one_minus_z) / discount
    tables_per_customer = (
        f * np.exp((1 - discount) * log_one_minus_z) / -np.expm1(log_one_minus_z)
    )
    return tables_per_customer[::-1], f[::-1]
