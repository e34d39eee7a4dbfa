"""Association measures for a word pair, computed from four counts.

``c12`` is the pair count, ``c1`` and ``c2`` are the marginal totals of its first and second word,
and ``n`` is the total over all pairs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Chi-square critical value for p = 0.001 with one degree of freedom.
STRONG_LLR_THRESHOLD = 10.83


def log_likelihood(
    c12: str = "c12", c1: str = "c1", c2: str = "c2", n: str = "n"
) -> Column:
    """Compute the log-likelihood ratio G² of the pair's 2x2 contingency table (Dunning 1993).

    The score is unsigned, so negatively associated pairs also score high. Cells with a non-positive
    observed or expected count contribute zero, so even inconsistent counts yield a number. Doubles
    are used because products of totals can overflow 64-bit integers.
    """
    pair_count, first_total, second_total, total = (
        f"double({count})" for count in (c12, c1, c2, n)
    )
    not_first = f"({total} - {first_total})"
    not_second = f"({total} - {second_total})"

    def cell_term_sql(observed: str, row_total: str, column_total: str) -> str:
        expected = f"try_divide({row_total} * {column_total}, {total})"
        term = f"{observed} * ln({observed} / {expected})"
        return f"if({observed} > 0 AND {expected} > 0, {term}, 0D)"

    terms = [
        cell_term_sql(pair_count, first_total, second_total),
        cell_term_sql(f"({first_total} - {pair_count})", first_total, not_second),
        cell_term_sql(f"({second_total} - {pair_count})", not_first, second_total),
        cell_term_sql(
            f"({not_first} - {second_total} + {pair_count})", not_first, not_second
        ),
    ]
    return expr(f"2 * ({' + '.join(terms)})")


def exact_product_sql(left: str, right: str) -> str:
    """Return SQL that multiplies two 64-bit counts without overflow or rounding."""
    return f"(cast({left} AS decimal(19, 0)) * cast({right} AS decimal(19, 0)))"


def _excess_sql(c12: str, c1: str, c2: str, n: str) -> str:
    return f"({exact_product_sql(c12, n)} - {exact_product_sql(c1, c2)})"


def association_sign(
    c12: str = "c12", c1: str = "c1", c2: str = "c2", n: str = "n"
) -> Column:
    """Return the exact sign (1, -1 or 0) of the pair's observed minus expected count.

    Rounding is monotonic, so products that differ as doubles can skip slow decimal arithmetic.
    """
    approx_diff = f"double({c12}) * {n} - double({c1}) * {c2}"
    counts_are_exact = f"greatest({c12}, {c1}, {c2}, {n}) < {1 << 53}"
    exact_diff = f"double({_excess_sql(c12, c1, c2, n)})"
    return expr(
        f"int(signum(if({approx_diff} != 0 AND {counts_are_exact}, {approx_diff}, {exact_diff})))"
    )


def is_strong() -> Column:
    """Return true for scored pairs with a statistically significant positive association."""
    return expr(f"llr >= {STRONG_LLR_THRESHOLD}D") & (association_sign() > 0)


def pointwise_mutual_information() -> Column:
    """Compute PMI, the base-2 log of the ratio of the observed to the expected pair count."""
    return expr("log2(double(c12) * n / (double(c1) * c2))")


def alternative_measures() -> dict[str, Column]:
    """Return other common association measures for a scored pair, keyed by column name."""
    expected = "(double(c1) * c2 / n)"
    excess = f"double({_excess_sql('c12', 'c1', 'c2', 'n')})"
    # Near independence, the exact difference preserves precision that the plain ratio would lose.
    relative_excess = f"({excess} / (double(c1) * c2))"
    log_ratio = f"if(abs({relative_excess}) < 0.5, log1p({relative_excess}), ln(c12 / {expected}))"
    npmi = f"greatest(-1D, least(1D, {log_ratio} / log1p((n - c12) / c12)))"
    marginal_product = "double(c1) * c2 * (n - c1) * (n - c2)"
    return {
        "expected": expr(expected),
        "pmi": expr(f"{log_ratio} / ln(2)"),
        "npmi": expr(f"if(c12 = n, 1D, {npmi})"),
        "t_score": expr(f"{excess} / n / sqrt(c12)"),
        "dice": expr("2D * c12 / (double(c1) + c2)"),
        "chi_square": expr(f"try_divide(n * {excess} * {excess}, {marginal_product})"),
    }


def round_score(score: str) -> Column:
    """Round the score to six decimals so that floating-point noise does not affect sort order.

    Spark's ``round`` converts through a string, which is slow. It is used only when the scaled
    score is so close to a rounding tie, or so large, that the scaling error could matter.
    """
    scaled = f"(({score}) * 1e6)"
    is_unambiguous = f"abs({scaled} - rint({scaled})) < 0.5D - abs({scaled}) * 1e-15"
    return expr(f"if({is_unambiguous}, rint({scaled}) / 1e6 + 0D, round({score}, 6))")
