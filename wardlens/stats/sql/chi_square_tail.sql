-- An expression: the upper tail at chi_square with df degrees of freedom, from the incomplete gamma
-- function's series below the mean and its continued fraction above.
CASE WHEN chi_square = 0 THEN 1
     WHEN chi_square < df + 2 THEN 1 - list_sum(list_transform(range(500), lambda k:
         exp((df / 2 + k) * ln(chi_square / 2) - chi_square / 2 - lgamma(df / 2 + k + 1))))
     ELSE exp(df / 2 * ln(chi_square / 2) - chi_square / 2 - lgamma(df / 2))
         / list_reduce(range(500, -1, -1)::DOUBLE[], lambda rest, k:
             chi_square / 2 + 2 * k + 1 - df / 2 - (k + 1) * (k + 1 - df / 2) / rest)
END
