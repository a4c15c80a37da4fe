"""Exact Gaussian process regression over one study's observed runs, evaluated by each task on its slice of the data.

It has zero prior mean and a Matérn 5/2 kernel (Rasmussen and Williams, Gaussian Processes for Machine
Learning, 2006, chapters 2, 4 and 5).
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import lru_cache, partial
from typing import Self

import numpy as np

from heliosweep.functions import acquisition
from heliosweep.functions.acquisition import AcquisitionConfig
from heliosweep.models.factors import IncrementalCholesky

DEFAULT_NOISE = AcquisitionConfig.noise
# Length scale and amplitude are bounded to [e^-3, e^3]; tuning starts with a grid search over integer exponents.
LOG_LIMIT = 3
LOG_GRID = tuple(itertools.product(range(-LOG_LIMIT, LOG_LIMIT + 1), repeat=2))
# Jitter values added to the noise, tried in order until the covariance matrix is no longer numerically singular.
JITTERS = (0, 1e-6, 1e-5, 1e-4, 1e-3)

_POINTS_PER_BATCH = 128
_BAND, _TRIANGLE_BAND = 96, 48
# Above this many observations, the full covariance matrix is never materialized.
_MAX_FULL_MATRIX_SIZE = 2_048
# Coordinates are clipped to this value so that their squares stay finite. The kernel reaches zero well before it.
_FAR_DISTANCE = 1e9
# This many standard deviations below the best value, expected improvement is under 1e-12 of the standard deviation.
_PRUNING_MARGIN = 7
# Tuning stops when a 10% change in a hyperparameter improves the log likelihood by less than _MIN_IMPROVEMENT.
_PROBE_STEP = math.log(1.1)
_MIN_IMPROVEMENT = 0.05
_MAX_STEP_MULTIPLIER = 8
# Number of observations used to compute the initial upper bounds for the grid.
_PILOT_SIZE = 64
# Relative slack added to upper bounds so that rounding errors never prune the optimum.
_ROUNDING_TOLERANCE = 1e-5
# Cache limits for Cholesky factors (count, matrix entries). The next tuning run mostly reuses the same hyperparameters.
_KEPT_FACTORS, _KEPT_ENTRIES = 14, 12_000_000
# Tuning searches along the amplitude, the length scale, and the ridge of constant a²/l⁵.
_SEARCH_DIRECTIONS = ((0, 1), (1, 0), (1, 2.5))


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = -2 * a @ b.T
    squared += np.einsum("ij,ij->i", a, a)[:, None]
    squared += np.einsum("ij,ij->i", b, b)
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def exact_pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Slower than `pairwise_distances`, but returns exactly 0 for equal points, which the likelihood is sensitive to."""
    return np.sqrt(
        sum(
            (a_col[:, None] - b_col) ** 2
            for a_col, b_col in zip(a.T, b.clip(-_FAR_DISTANCE, _FAR_DISTANCE).T)
        )
    )


def matern(
    distance: np.ndarray, length_scale: float, amplitude: float = 1.0
) -> np.ndarray:
    """a²(1 + s + s²/3)·exp(-s) with s = √5·distance/l, computed in place because the matrices are large."""
    minus_s = distance * (-math.sqrt(5) / length_scale)
    result = minus_s - 3
    result *= minus_s
    result += 3
    result *= np.exp(minus_s, out=minus_s)
    result *= amplitude**2 / 3
    return result


class GaussianProcess:
    """Exact Gaussian process posterior conditioned on a set of observations."""

    def __init__(
        self,
        points: np.ndarray,
        values: np.ndarray,
        length_scale: float,
        amplitude: float,
        noise: float = DEFAULT_NOISE,
    ):
        self.points = points
        self.length_scale = length_scale
        self.amplitude = amplitude
        self.noise = noise
        self._values, self.best = values, values.max()
        # Storing row bands without their trailing zeros halves the cost of every prediction.
        if len(points) > _MAX_FULL_MATRIX_SIZE:
            self._bands = _inverse_cholesky_bands(
                points, length_scale, amplitude, noise
            )
            self.weights = np.concatenate(
                [band @ values[: band.shape[1]] for band in self._bands]
            )
        else:
            prior = matern(
                exact_pairwise_distances(points, points), length_scale, amplitude
            )
            whitener = invert_lower_triangular(
                _cholesky_with_jitter(prior, len(points), amplitude**2 + noise)
            )
            self._bands = [
                whitener[row : row + _BAND, : row + _BAND]
                for row in range(0, len(points), _BAND)
            ]
            self.weights = whitener @ values
        self._log_det = (
            -2
            * np.log(
                np.concatenate(
                    [band[:, -len(band) :].diagonal() for band in self._bands]
                )
            ).sum()
        )

    def prior(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return matern(pairwise_distances(a, b), self.length_scale, self.amplitude)

    def whiten(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield L⁻¹k for each point in row batches, where LLᵀ is the covariance of the observations."""
        for start in range(0, len(points), _POINTS_PER_BATCH):
            k = self.prior(
                self.points,
                points[start : start + _POINTS_PER_BATCH].clip(
                    -_FAR_DISTANCE, _FAR_DISTANCE
                ),
            )
            yield np.vstack([band @ k[: band.shape[1]] for band in self._bands]).T

    def predict(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior mean and standard deviation at each point."""
        blocks = [
            (v @ self.weights, np.einsum("ij,ij->i", v, v)) for v in self.whiten(points)
        ]
        mean, explained_variance = map(np.concatenate, zip(*blocks))
        return mean, np.sqrt(np.maximum(self.amplitude**2 - explained_variance, 0))

    def kernel_weights(self) -> np.ndarray:
        """Return K⁻¹y. The mean at a point is the dot product of these weights with its kernel vector."""
        total = np.zeros(len(self.points))
        for start, band in zip(itertools.count(0, _BAND), self._bands):
            total[: band.shape[1]] += self.weights[start : start + _BAND] @ band
        return total

    def leave_one_out(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each observation's leave-one-out mean and standard deviation from the diagonal of K⁻¹ (section 5.4.2)."""
        precision = np.zeros(len(self.points))
        for band in self._bands:
            precision[: band.shape[1]] += np.einsum("ij,ij->j", band, band)
        return self._values - self.kernel_weights() / precision, np.sqrt(
            np.maximum(1 / precision - self.noise, 0)
        )

    def log_likelihood(self) -> float:
        return (
            -float(
                self.weights @ self.weights
                + self._log_det
                + len(self.points) * math.log(2 * math.pi)
            )
            / 2
        )


class SparseGaussianProcess:
    """Sparse posterior over any number of runs, using an exact process's observations as inducing points.

    This is the DTC model of Quiñonero-Candela and Rasmussen (2005). ``gram`` is the sum of `gram_of` over the runs.
    """

    def __init__(self, inducing: GaussianProcess, gram: np.ndarray):
        self._inducing = inducing
        gram = gram.reshape(-1, len(inducing.points))
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1])
        self._root = eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + inducing.noise)
        self._weights = self._root @ (self._root.T @ gram[-1])

    @staticmethod
    def gram_of(
        inducing: GaussianProcess, points: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return a batch's Gram matrix and moments in whitened coordinates, which keep the final solve well conditioned."""
        total = np.zeros((len(inducing.points) + 1, len(inducing.points)))
        for block in inducing.whiten(points):
            total += np.vstack([block.T, values[: len(block)]]) @ block
            values = values[len(block) :]
        return total.ravel()

    def predict(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prior_variance = self._inducing.amplitude**2
        noise = self._inducing.noise
        blocks = [
            (
                v @ self._weights,
                prior_variance
                - (v * v).sum(axis=1)
                + noise * ((v @ self._root) ** 2).sum(axis=1),
            )
            for v in self._inducing.whiten(points)
        ]
        mean, variance = map(np.concatenate, zip(*blocks))
        return mean, np.sqrt(np.maximum(variance, 0))


class IncrementalPosterior:
    """Posterior at a fixed set of points, with a rank-one update per new observation instead of a full refit."""

    def __init__(self, process: GaussianProcess, points: np.ndarray, max_updates: int):
        self._process = process
        self._points = points
        self._rank = len(process.points)
        self._whitened = np.empty((self._rank + max_updates, len(points)))
        whitened = np.concatenate(
            [v.T for v in process.whiten(points)],
            axis=1,
            out=self._whitened[: self._rank],
        )
        self._mean = process.weights @ whitened
        self._variance = process.amplitude**2 - np.einsum(
            "ij,ij->j", whitened, whitened
        )
        self._pending, self._record = [], process.best
        self.best = process.best
        self.settings = (process.length_scale, process.amplitude)

    def moments(self, index: int) -> tuple[float, float]:
        return self._mean[index], math.sqrt(max(self._variance[index], 0))

    def scores(
        self, rule: str, config: AcquisitionConfig = AcquisitionConfig()
    ) -> np.ndarray:
        """Return acquisition scores for ranking. Expected improvement far below `acquisition.SCORE_RESOLUTION` becomes 0."""
        std = np.sqrt(np.maximum(self._variance, 0))
        if rule != "ei":
            return score(rule, self._mean, std, self.best, config)
        candidates = np.flatnonzero(
            self._mean + _PRUNING_MARGIN * std > self.best + config.margin
        )
        scores = np.zeros(len(std))
        if len(candidates):
            scores[candidates] = score(
                rule, self._mean[candidates], std[candidates], self.best, config
            )
        return scores

    def expect(self, index: int) -> None:
        """Add a pending observation at the point's posterior mean (kriging believer; Ginsbourger, Le Riche and Carraro, 2010).

        The means are unchanged, but the variance near the point shrinks, so the next selection explores elsewhere.
        """
        whitened = self._whitened[: self._rank]
        covariance = (
            self._process.prior(self._points[[index]], self._points)[0]
            - whitened[:, index] @ whitened
        )
        scale = math.sqrt(max(self._variance[index], 0) + self._process.noise)
        self._whitened[self._rank] = row = covariance / scale
        self._variance -= row * row
        self._rank += 1
        self._pending.append((index, row, scale))
        self.best = max(self.best, self._mean[index])

    def reveal(self, values: Sequence[float]) -> None:
        """Replace the predicted values of the pending points with their observed values."""
        for (index, row, scale), value in zip(self._pending, values, strict=True):
            self._mean += row * ((value - self._mean[index]) / scale)
        self._pending = []
        self.best = self._record = max(self._record, *values)

    def observe(self, index: int, value: float) -> None:
        self.expect(index)
        self.reveal([value])


def score(
    rule: str,
    mean: np.ndarray,
    std: np.ndarray,
    best: float,
    config: AcquisitionConfig = AcquisitionConfig(),
) -> np.ndarray:
    """Evaluate a ``functions.acquisition`` rule on NumPy arrays, for searches that select many points within a task."""
    if rule == "ucb":
        return mean + config.confidence * std
    has_variance = std > acquisition.MIN_STD
    z = np.divide(
        mean - best - config.margin, std, out=np.zeros_like(mean), where=has_variance
    )
    abs_z = np.minimum(np.abs(z), acquisition.TAIL_CUTOFF)
    gaussian = np.exp(-0.5 * z * z)
    tail = (
        gaussian
        * _horner(acquisition.TAIL_NUMERATOR, abs_z)
        / _horner(acquisition.TAIL_DENOMINATOR, abs_z)
    )
    probability = np.where(z > 0, 1 - tail, tail)
    if rule == "p_improve":
        return probability
    return (
        has_variance
        * std
        * np.maximum(z * probability + gaussian / math.sqrt(2 * math.pi), 0)
    )


def _horner(coefficients: Sequence[float], x: np.ndarray) -> np.ndarray:
    result = coefficients[0] * x + coefficients[1]
    for coefficient in coefficients[2:]:
        result *= x
        result += coefficient
    return result


class LogMarginalLikelihood:
    """The log marginal likelihood as a function of log length scale and log amplitude.

    The ``cache_size`` most recent Cholesky factors are cached. When the same hyperparameters are evaluated with more
    observations, the cached factor is extended instead of recomputed.
    """

    def __init__(self, noise: float, cache_size: int = 1):
        self._noise = noise
        self._n_kept = cache_size
        self._factors = {}
        self._apart = np.empty((0, 0))

    def observe(self, points: np.ndarray, values: np.ndarray) -> Self:
        """Set the observations. The previous observations must be a prefix of the new ones."""
        n, n_previous = len(values), len(self._apart)
        self._apart = np.pad(self._apart, (0, n - n_previous))
        for start in range(n_previous, n, _TRIANGLE_BAND):
            band = exact_pairwise_distances(
                points[start : (stop := start + _TRIANGLE_BAND)], points[:stop]
            )
            self._apart[start:stop, :stop], self._apart[:stop, start:stop] = (
                band,
                band.T,
            )
        self._values, self._found = values, {}
        self._bordered = lru_cache(3)(
            partial(_bordered_correlation, self._apart, values)
        )
        # If all points are identical, all length scales tie. The tie only holds if every factor is computed the same way.
        if n == n_previous or not self._apart[0].any():
            self._factors.clear()
        return self

    def __call__(self, log_length: float, log_amplitude: float) -> float:
        # Round so that hyperparameters map to the same cache key after an exp/log round trip.
        key = round(float(log_length), 13), round(float(log_amplitude), 13)
        if key not in self._found:
            variance = math.exp(2 * log_amplitude)
            self._factors[key] = factor = self._factor(
                self._factors.pop(key, None), key[0], variance
            )
            while len(self._factors) > min(
                self._n_kept, _KEPT_ENTRIES // self._apart.size + 1
            ):
                del self._factors[next(iter(self._factors))]
            self._found[key] = _log_density(
                factor.whitened @ factor.whitened, factor.pivots, variance
            )
        return self._found[key]

    def ceilings_below(
        self, log_length: int, log_amplitude: int
    ) -> dict[tuple[int, int], float]:
        """Return log likelihood upper bounds for grid points with a lower amplitude than the one just evaluated.

        Relative to the signal, a lower amplitude only adds noise. Every pivot increases by at least the added noise, and
        the Cauchy-Schwarz inequality bounds how much the data-fit term can decrease.
        """
        if not (factor := self._factors.get((log_length, log_amplitude))):
            return {}
        data_fit = factor.whitened @ factor.whitened
        slope = np.square(factor.solved()).sum()
        upper_bounds = {}
        for lower in range(-LOG_LIMIT, log_amplitude):
            if (
                added_noise := self._noise / (variance := math.exp(2 * lower))
                - factor.nugget
            ) > 0:
                bound = _log_density(
                    data_fit and data_fit / (1 + added_noise * slope / data_fit),
                    factor.pivots + added_noise,
                    variance,
                )
                upper_bounds[log_length, lower] = bound + _ROUNDING_TOLERANCE * (
                    len(self._values) + abs(bound)
                )
        return upper_bounds

    def _factor(
        self, kept: IncrementalCholesky | None, log_length: float, variance: float
    ) -> IncrementalCholesky:
        if kept:
            new_rows = slice(len(kept.pivots), None)
            with suppress(np.linalg.LinAlgError):
                kept.extend(
                    matern(self._apart[new_rows], math.exp(log_length)).T,
                    self._values[new_rows],
                )
                return kept
        for jitter in JITTERS:
            with suppress(np.linalg.LinAlgError):
                return IncrementalCholesky(
                    self._bordered(log_length), (self._noise + jitter) / variance
                )
        raise np.linalg.LinAlgError(
            f"The covariance stays singular with {jitter} added to its noise"
        )


def build_likelihood(
    points: np.ndarray, values: np.ndarray, noise: float = DEFAULT_NOISE
) -> LogMarginalLikelihood:
    """Build the log marginal likelihood for a fixed set of observations."""
    return LogMarginalLikelihood(noise).observe(points, values)


def _bordered_correlation(
    apart: np.ndarray, values: np.ndarray, log_length: float
) -> np.ndarray:
    """Build the correlation matrix bordered by ``values``, filling only the upper row bands that the factorisation reads."""
    bordered = np.empty((len(values) + 1, len(values) + 1))
    bordered[:-1, -1] = values
    for start in range(0, len(values), _TRIANGLE_BAND):
        band = slice(start, start + _TRIANGLE_BAND), slice(start, None)
        bordered[:-1, :-1][band] = matern(apart[band], math.exp(log_length))
    return bordered


def _log_density(data_fit: float, pivots: np.ndarray, variance: float) -> float:
    return (
        -float(
            data_fit / variance
            + np.log(pivots).sum()
            + len(pivots) * math.log(2 * math.pi * variance)
        )
        / 2
    )


class HyperparameterTuner:
    """Finds the maximum-likelihood length scale and amplitude for a growing set of observations.

    An observation can increase the log likelihood by at most the peak log density of the noise. This gives an
    upper bound for every grid point, and points whose bound is below the current best are not re-evaluated. The
    initial bounds come from a small pilot sample, which prunes poor hyperparameters cheaply.
    """

    def __init__(self, noise: float = DEFAULT_NOISE):
        self._noise = noise
        self._ceilings = dict.fromkeys(LOG_GRID, math.inf)
        self._likelihood = LogMarginalLikelihood(noise, _KEPT_FACTORS)

    def tune(
        self,
        points: np.ndarray,
        values: np.ndarray,
        initial_params: tuple[float, float],
    ) -> tuple[float, float]:
        if len(values) > 2 * _PILOT_SIZE and min(self._ceilings.values()) == math.inf:
            pilot = build_likelihood(
                points[:_PILOT_SIZE], values[:_PILOT_SIZE], self._noise
            )
            self._contenders(
                pilot, pilot.ceilings_below, self._allowance(_PILOT_SIZE), -math.inf
            )
        likelihood = self._likelihood.observe(points, values)
        return tuple(
            map(
                math.exp,
                self.search(
                    likelihood,
                    len(values),
                    initial_params,
                    below=likelihood.ceilings_below,
                ),
            )
        )

    def search(
        self,
        objective: Callable[[float, float], float],
        n_observed: int,
        initial_params: tuple[float, float],
        announce: Callable = lambda params: None,
        below: Callable[[int, int], dict] = lambda *node: {},
    ) -> np.ndarray:
        """Return the best log hyperparameters. ``announce`` receives upcoming candidates so it can evaluate them in a batch."""
        best = np.log(initial_params).clip(-LOG_LIMIT, LOG_LIMIT)
        announce(np.vstack([LOG_GRID, best]))
        candidates = self._contenders(
            objective, below, self._allowance(n_observed), objective(*best)
        )
        best = max([best, *candidates], key=lambda params: objective(*params))
        return _hill_climb(objective, np.array(best, dtype=float), announce)

    def _contenders(
        self, objective: Callable, below: Callable, max_gain: float, best_value: float
    ) -> list[tuple[int, int]]:
        """Evaluate and return the grid points that could match the best value. High amplitudes go first to bound the rest."""
        candidates = []
        for node in sorted(
            LOG_GRID, key=lambda node: (-node[1], -self._ceilings[node])
        ):
            if self._ceilings[node] + max_gain >= best_value - _ROUNDING_TOLERANCE:
                self._ceilings[node], best_value = objective(*node) - max_gain, max(
                    best_value, objective(*node)
                )
                candidates.append(node)
                for other, upper_bound in below(*node).items():
                    self._ceilings[other] = min(
                        self._ceilings[other], upper_bound - max_gain
                    )
        return sorted(candidates)

    def _allowance(self, n_observed: int) -> float:
        return -n_observed * math.log(2 * math.pi * self._noise) / 2


def _hill_climb(
    objective: Callable[[float, float], float], current: np.ndarray, announce: Callable
) -> np.ndarray:
    """Maximize ``objective`` within the bounds, cycling through the search directions until none improves it."""
    steps = _PROBE_STEP * np.array(_SEARCH_DIRECTIONS)
    directions = itertools.cycle(steps)
    probes = np.vstack([(0, 0), steps, -steps])
    n_stalled = 0
    while n_stalled < len(_SEARCH_DIRECTIONS):
        announce((current + probes).clip(-LOG_LIMIT, LOG_LIMIT))
        step, f_current = next(directions), objective(*current)
        moves = [
            (current + sign * step).clip(-LOG_LIMIT, LOG_LIMIT) for sign in (-1, 1)
        ]
        f_minus, f_plus = (objective(*move) for move in moves)
        if max(f_minus, f_plus) <= f_current + _MIN_IMPROVEMENT:
            n_stalled += 1
            continue
        # Parabolic interpolation: also try a step towards the vertex of the parabola through the three values.
        multiplier = np.clip(
            (f_plus - f_minus) / max(2 * (2 * f_current - f_minus - f_plus), 1e-9),
            -_MAX_STEP_MULTIPLIER,
            _MAX_STEP_MULTIPLIER,
        )
        moves.append((current + multiplier * step).clip(-LOG_LIMIT, LOG_LIMIT))
        announce((moves[-1] + probes).clip(-LOG_LIMIT, LOG_LIMIT))
        current, n_stalled = max(moves, key=lambda move: objective(*move)), 0
    return current


def _cholesky_with_jitter(
    covariance: np.ndarray, n: int, diagonal: float
) -> np.ndarray:
    """Set the first ``n`` diagonal entries in place, adding jitter if needed, and return the Cholesky factor."""
    for jitter in JITTERS:
        np.fill_diagonal(covariance[:n, :n], diagonal + jitter)
        with suppress(np.linalg.LinAlgError):
            return np.linalg.cholesky(covariance.T)
    raise np.linalg.LinAlgError(
        f"The covariance stays singular with {jitter} added to its noise"
    )


def _inverse_cholesky_bands(
    points: np.ndarray, length_scale: float, amplitude: float, noise: float
) -> list[np.ndarray]:
    """Return L⁻¹ as row bands. They are factored and then inverted in place, so only one triangle is in memory."""
    for jitter in JITTERS:
        with suppress(np.linalg.LinAlgError):
            bands = _cholesky_bands(points, length_scale, amplitude, noise + jitter)
            break
    else:
        raise np.linalg.LinAlgError(
            f"The covariance stays singular with {jitter} added to its noise"
        )
    for start, band in zip(itertools.count(0, _BAND), bands):
        product = np.zeros((len(band), start))
        for offset, prev_band in zip(range(0, start, _BAND), bands):
            product[:, : offset + _BAND] += band[:, offset : offset + _BAND] @ prev_band
        band[:, :start] = -band[:, start:] @ product
    return bands


def _cholesky_bands(
    points: np.ndarray, length_scale: float, amplitude: float, noise: float
) -> list[np.ndarray]:
    """Return the Cholesky factor as row bands, with each diagonal block replaced by its inverse."""
    bands = []
    for start in range(0, len(points), _BAND):
        band = matern(
            exact_pairwise_distances(
                points[start : start + _BAND], points[: start + _BAND]
            ),
            length_scale,
            amplitude,
        )
        for offset, prev_band in zip(itertools.count(0, _BAND), bands):
            block = band[:, offset : offset + _BAND]
            block[:] = (block - band[:, :offset] @ prev_band[:, :offset].T) @ prev_band[
                :, offset:
            ].T
        schur_complement = (
            band[:, start:]
            + noise * np.eye(len(band))
            - band[:, :start] @ band[:, :start].T
        )
        band[:, start:] = invert_lower_triangular(np.linalg.cholesky(schur_complement))
        bands.append(band)
    return bands


def invert_lower_triangular(factor: np.ndarray) -> np.ndarray:
    """Invert a lower triangular matrix by recursive block inversion; NumPy's inverse does not exploit the zeros."""
    half = len(factor) // 2
    if half < 32:
        return np.linalg.inv(factor)
    top = invert_lower_triangular(factor[:half, :half])
    bottom = invert_lower_triangular(factor[half:, half:])
    return np.block(
        [
            [top, np.zeros((half, len(bottom)))],
            [-bottom @ (factor[half:, :half] @ top), bottom],
        ]
    )
