"""Distribution functions and divergences."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

_NUM_TERMS = 60


def chi_square_tail(statistic: str) -> Column:
    """Compute the chi-square survival function (p-value) with one degree of freedom.

    This is the regularized incomplete gamma function Q(1/2, statistic/2), evaluated by its power
    series near zero and by its continued fraction elsewhere, to about 14 digits.
    """
    x = f"({statistic} / 2D)"
    factor = f"exp(-{x}) * sqrt({x} / pi())"
    indices = f"sequence({_NUM_TERMS}, 1)"
    series = f"aggregate({indices}, 1D, (rest, k) -> 1 + rest * {x} / (k + 0.5D))"
    fraction = f"aggregate({indices}, 0D, (rest, k) -> k * (k - 0.5D) / ({x} + 2 * k + 0.5D - rest))"
    return expr(
        f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 2 THEN 1 - 2 * {factor} * {series} "
        f"ELSE {factor} / ({x} + 0.5D - {fraction}) END"
    )


def is_significant(statistic: str, alpha: str) -> Column:
    """Return true if the statistic's p-value (:func:`chi_square_tail`) is at most ``alpha``.

    Cheap upper and lower bounds skip the full computation except near the critical value.
    """
    upper_bound = f"exp(-{statistic} / 2) / sqrt(pi() * {statistic} / 2)"
    lower_bound = f"{upper_bound} * {statistic} / ({statistic} + 1)"
    fast_path = expr(
        f"CASE WHEN {statistic} <= 0 THEN {alpha} >= 1 WHEN {upper_bound} < {alpha} THEN true "
        f"WHEN {lower_bound} > {alpha} THEN false END"
    )
    return coalesce(fast_path, chi_square_tail(statistic) <= expr(alpha))


def js_overlap_term(p: str, q: str) -> Column:
    """Compute one outcome's contribution to the overlap of two distributions, for p, q > 0.

    The Jensen-Shannon divergence in bits is 1 minus the sum of these terms. Outcomes present in
    only one distribution contribute zero, so an inner join is sufficient.
    """
    return expr(f"({p} * log1p({q} / {p}) + {q} * log1p({p} / {q})) / ln(4)")


def js_divergence_from_overlap(overlap: str) -> Column:
    """Convert summed :func:`js_overlap_term` to Jensen-Shannon divergence; a null sum counts as 0."""
    return expr(f"greatest(0D, 1 - coalesce({overlap}, 0D))")
