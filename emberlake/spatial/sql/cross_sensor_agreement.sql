WITH confirmed AS (
    SELECT DISTINCT a.x, a.y, a.acq_datetime, a.sensor_source, true AS seen
    FROM (SELECT *, floor(y * 100) + unnest([-1, 0, 1]) AS band FROM valid_fires) AS a
    JOIN valid_fires AS b ON band = floor(b.y * 100)
    WHERE a.sensor_source <> b.sensor_source AND abs(epoch_us(a.acq_datetime) - epoch_us(b.acq_datetime)) <= 7200e6
      AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
          + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) <= 1
)
SELECT sensor_source, day, count(*) AS n_detections, count(seen) AS n_confirmed,
       count(seen) / count(*) AS agreement_rate
FROM valid_fires LEFT JOIN confirmed USING (x, y, acq_datetime, sensor_source)
GROUP BY ALL
