-- For a table "pairs" (g, a, b): each group's number of pairs and the correlation of their mean ranks.
SELECT g, count(*) AS n, nullif(corr(rank_a, rank_b), 'NaN'::DOUBLE) AS r
FROM (
    SELECT g, rank() OVER (PARTITION BY g ORDER BY a) + (count(*) OVER (PARTITION BY g, a) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY g ORDER BY b) + (count(*) OVER (PARTITION BY g, b) - 1) / 2 AS rank_b
    FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL
)
GROUP BY g
