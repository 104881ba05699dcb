WITH exact AS (
    SELECT measure, round(v * 1e6)::HUGEINT AS millionths FROM mart_values
), spans AS (
    SELECT measure, if(min(millionths) = max(millionths), 500000, 0) AS pad,
           min(millionths) - pad AS low, max(millionths) - min(millionths) + 2 * pad AS width
    FROM exact
    GROUP BY measure
), bins AS (
    SELECT *, unnest(range(1, 41))::INT AS bin_no FROM spans
)
SELECT measure, bin_no, (low + width * (bin_no - 1) / 40) / 1e6 AS bin_low,
       (low + width * bin_no / 40) / 1e6 AS bin_high,
       count(*) FILTER (40 * (millionths - low) >= width * (bin_no - 1)
                        AND (40 * (millionths - low) < width * bin_no OR bin_no = 40)) AS n_rows
FROM bins JOIN exact USING (measure)
GROUP BY ALL
