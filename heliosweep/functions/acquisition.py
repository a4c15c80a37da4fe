"""Acquisition functions that score a candidate from its predicted mean and standard deviation."""

import math
from dataclasses import dataclass

from heliosweep.functions.numbers import clip
from heliosweep.functions.sql import double

ACQUISITION_FUNCTIONS = ("ei", "ucb", "p_improve")

# Predictions with a standard deviation at or below this are treated as deterministic.
MIN_STD = 1e-8
# Searches compare scores at this resolution so that floating-point error does not affect candidate selection.
SCORE_RESOLUTION = 1e-6

# Rational approximation of the normal tail, highest power first (Hart, Computer Approximations, 1968).
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations the tail probability is below 1e-290.
TAIL_CUTOFF = 37.0


@dataclass(frozen=True)
class AcquisitionConfig:
    """Settings for the exploration-exploitation trade-off of a search.

    ``margin`` is the minimum gain that counts as an improvement, ``confidence`` is the width of the upper confidence
    bound in standard deviations (99% by default), and ``noise`` is the observation noise variance.
    """

    margin: float = 0.01
    confidence: float = 2.576
    noise: float = 1e-4

    def __post_init__(self):
        if not self.noise > 0:
            raise ValueError(
                f"The noise must be positive, or repeated settings cannot be modelled; got {self.noise}"
            )


def scores(
    config: AcquisitionConfig = AcquisitionConfig(), best: str = "best_pce"
) -> dict[str, str]:
    """Return each acquisition function's SQL expression over ``post_mean``, ``post_std`` and the best value so far."""
    return {
        "ei": expected_improvement("post_mean", "post_std", best, config.margin),
        "ucb": upper_confidence_bound("post_mean", "post_std", config.confidence),
        "p_improve": probability_of_improvement(
            "post_mean", "post_std", best, config.margin
        ),
    }


def normal_pdf(z: str) -> str:
    return f"(exp(-0.5D * {z} * {z}) / {double(math.sqrt(2 * math.pi))})"


def normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF to about 1e-15, since Spark SQL has no ``erf`` function."""
    abs_z = clip(f"abs({z})", "0D", double(TAIL_CUTOFF))
    ratio = f"{_evaluate_polynomial(TAIL_NUMERATOR, abs_z)} / {_evaluate_polynomial(TAIL_DENOMINATOR, abs_z)}"
    return f"abs(if({z} > 0, 1D, 0D) - exp(-0.5D * {z} * {z}) * {ratio})"


def probability_of_improvement(
    mean: str, std: str, best: str, margin: float = AcquisitionConfig.margin
) -> str:
    return normal_cdf(_improvement_z_score(mean, std, best, margin))


def expected_improvement(
    mean: str, std: str, best: str, margin: float = AcquisitionConfig.margin
) -> str:
    z = _improvement_z_score(mean, std, best, margin)
    standardized_ei = f"greatest({z} * {normal_cdf(z)} + {normal_pdf(z)}, 0D)"
    return f"(if({std} <= {double(MIN_STD)}, 0D, {std}) * {standardized_ei})"


def upper_confidence_bound(
    mean: str, std: str, confidence: float = AcquisitionConfig.confidence
) -> str:
    return f"({mean} + {double(confidence)} * {std})"


def _improvement_z_score(mean: str, std: str, best: str, margin: float) -> str:
    return f"if({std} <= {double(MIN_STD)}, 0D, ({mean} - {best} - {double(margin)}) / {std})"


def _evaluate_polynomial(coefficients: tuple[float, ...], x: str) -> str:
    expr = double(coefficients[0])
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {x} + {double(coefficient)})"
    return expr
