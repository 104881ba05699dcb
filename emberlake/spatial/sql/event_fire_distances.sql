-- Every event point with every fire up to 10 km and three days from it, by the haversine formula.
SELECT e.x, e.y, e.day, f.x AS fire_x, f.y AS fire_y, f.day AS fire_day, f.day - e.day AS lag,
       2 * 6371 * asin(sqrt(pow(sin(radians(f.y - e.y) / 2), 2)
           + cos(radians(e.y)) * cos(radians(f.y)) * pow(sin(radians(f.x - e.x) / 2), 2))) AS km
FROM (SELECT DISTINCT x, y, day, day + unnest(range(-3, 4))::INT AS other_day FROM valid_events) AS e
JOIN valid_fires AS f ON f.day = other_day AND abs(f.y - e.y) < 0.1
WHERE km <= 10
