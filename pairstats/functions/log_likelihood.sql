-- The log-likelihood ratio of the columns c12, c1, c2 and n.
2 * list_reduce(
    list_transform(
        [
            [c12::DOUBLE, c1::DOUBLE * c2 / n],
            [c1::DOUBLE - c12, c1::DOUBLE * (n::DOUBLE - c2) / n],
            [c2::DOUBLE - c12, (n::DOUBLE - c1) * c2 / n],
            [n::DOUBLE - c1 - c2 + c12, (n::DOUBLE - c1) * (n::DOUBLE - c2) / n]
        ],
        lambda cell: CASE WHEN cell[1] > 0 AND cell[2] > 0
            THEN cell[1] * ln(cell[1] / cell[2]) ELSE 0 END),
    lambda total, term: total + term)
