"""Beta distribution quantiles as a column expression, since Spark SQL has no built-in function for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.text import let

_GRID_STEPS = 192
# Lower bound for alpha and beta, in case either has been rounded to 0.
_MIN_PARAMETER = 1e-9


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the quantile (inverse CDF) of Beta(`alpha`, `beta`) at `probability`, to about three decimal places.

    The density is integrated numerically in log-odds space, where it is finite and unimodal for all parameters.
    The grid is dense at the mode and coarser further out, so it also covers the long tail of a parameter near 0.
    """
    if not 0 < probability < 1:
        raise ValueError("the probability must be between 0 and 1")

    def compute_quantile(grid: Column) -> Column:
        def grid_point(steps: Column) -> Column:
            return grid["first"] + steps * grid["step"]

        def to_log_odds(point: Column) -> Column:
            return grid["peak"] + grid["unit"] * F.sinh(point)

        def compute_mass(point: Column, log_odds: Column) -> Column:
            return F.exp(
                _log_density(grid["alpha"], grid["beta"], log_odds) - grid["height"]
            ) * F.cosh(point)

        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(_GRID_STEPS - 1)), lambda i: grid_point(i + 0.5)
        )
        masses = let(
            midpoints,
            lambda points: F.zip_with(
                points, F.transform(points, to_log_odds), compute_mass
            ),
        )
        return 1 / (
            1
            + F.exp(
                -to_log_odds(
                    grid_point(
                        let(
                            masses,
                            lambda values: _quantile_position(values, probability),
                        )
                    )
                )
            )
        )

    return let(
        _integration_grid(
            *(
                F.greatest(parameter, F.lit(_MIN_PARAMETER))
                for parameter in (alpha, beta)
            )
        ),
        compute_quantile,
    )


def _integration_grid(alpha: Column, beta: Column) -> Column:
    """Build a grid spanning six peak widths on each side of the mode, plus a margin for each exponential tail."""
    mode = F.log(alpha / beta)
    width = F.sqrt(1 / alpha + 1 / beta)
    scale = F.least(width, F.lit(1.0))
    left, right = (F.asinh((6 * width + 15 / rate) / scale) for rate in (alpha, beta))
    density_fields = {
        "alpha": alpha,
        "beta": beta,
        "peak": mode,
        "height": _log_density(alpha, beta, mode),
    }
    return F.struct(
        *alias_columns(
            density_fields
            | {"unit": scale, "first": -left, "step": (left + right) / _GRID_STEPS}
        )
    )


def _log_density(alpha: Column, beta: Column, log_odds: Column) -> Column:
    """Compute log(p^alpha (1 - p)^beta) without overflowing for any value of `log_odds`."""
    slope = F.when(log_odds < 0, alpha).otherwise(-beta)
    return slope * log_odds - (alpha + beta) * F.log1p(F.exp(-F.abs(log_odds)))


def _quantile_position(masses: Column, probability: float) -> Column:
    """Return the fractional index at which the cumulative sum of `masses` reaches `probability` times their total."""

    def accumulate(acc: Column, mass: Column) -> Column:
        remaining = acc["missing"]
        fraction = (
            F.when(remaining >= mass, 1.0)
            .when(remaining > 0, remaining / mass)
            .otherwise(0.0)
        )
        return F.struct(
            *alias_columns(
                {"missing": remaining - mass, "steps": acc["steps"] + fraction}
            )
        )

    target_mass = probability * F.aggregate(
        masses, F.lit(0.0), lambda total, mass: total + mass
    )
    return F.aggregate(
        masses,
        F.struct(*alias_columns({"missing": target_mass, "steps": F.lit(0.0)})),
        accumulate,
    )["steps"]
