-- For a table "correlations" (g, n, r): Student's two-sided tail, by Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH series AS (
    SELECT *, least(abs(r), 1) AS sine,
           coalesce(list_sum(list_transform(range(n % 2, n - 3, 2),
               lambda k: exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(1 - least(r * r, 1), k / 2))), 0) AS terms
    FROM correlations
)
SELECT g, n, r,
       if(r IS NULL OR n < 3, NULL,
          greatest(0, 1 - n % 2 * asin(sine) * 2 / pi() - sine * terms / sqrt(pi()))) AS p_value
FROM series
