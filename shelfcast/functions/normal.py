"""Standard normal distribution functions, which Spark SQL lacks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, log, signum, sqrt, when

# Numerator and denominator coefficients, highest power first, of the quantile's central and outer
# approximation in Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_CENTRAL_QUANTILE_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_OUTER_QUANTILE_COEFFS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
# Tail area coefficients in the same layout, from approximation 5666 in Hart et al., "Computer Approximations" (1968).
_TAIL_AREA_COEFFS = (
    (
        0.0352624965998911,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        0.0883883476483184,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)
# Beyond this many standard deviations, the tail probability underflows a double.
_TAIL_CUTOFF = 40.0


def normal_quantile(probability: Column) -> Column:
    """Compute the standard normal inverse CDF, accurate to full precision between 1e-10 and 1 - 1e-10."""
    offset = probability - 0.5
    central = offset * _evaluate_rational(
        _CENTRAL_QUANTILE_COEFFS, 0.180625 - offset * offset
    )
    r = sqrt(-log(least(probability, 1 - probability)))
    return when(F.abs(offset) <= 0.425, central).otherwise(
        signum(offset) * _evaluate_rational(_OUTER_QUANTILE_COEFFS, r - 1.6)
    )


def normal_tail_loss(z: Column) -> Column:
    """Compute the standard normal loss function at |z|: E[max(Z - |z|, 0)]."""
    abs_z = when(F.abs(z) > _TAIL_CUTOFF, _TAIL_CUTOFF).otherwise(F.abs(z))
    return exp(-abs_z * abs_z / 2) * (
        1 / math.sqrt(2 * math.pi)
        - abs_z * _evaluate_rational(_TAIL_AREA_COEFFS, abs_z)
    )


def _evaluate_rational(
    coefficients: tuple[Sequence[float], Sequence[float]], x: Column
) -> Column:
    numerator, denominator = coefficients
    return _evaluate_polynomial(numerator, x) / _evaluate_polynomial(denominator, x)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    result = lit(coefficients[0])
    for coefficient in coefficients[1:]:
        result = result * x + coefficient
    return result
