-- Each core point hands the lowest id that it knows on to the core points near it, until nothing changes.
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT x, y, count(*) AS n, min(event_id_cnty) AS site FROM window_events GROUP BY x, y
), near AS MATERIALIZED (
    SELECT a.site, b.site AS other, b.n
    FROM sites AS a JOIN sites AS b ON b.y BETWEEN a.y - 0.02 AND a.y + 0.02
    WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
              + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) <= 2
), cores(site, cluster_id) USING KEY (site) AS (
    SELECT site, site FROM near GROUP BY site HAVING sum(n) >= 10
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM cores AS changed JOIN near USING (site) JOIN recurring.cores AS held ON held.site = other
    WHERE changed.cluster_id < held.cluster_id
    GROUP BY other
), roles AS (
    SELECT near.site, if(bool_or(near.site = other), 'core', 'border') AS point_role, min(cluster_id) AS cluster_id
    FROM near JOIN cores ON cores.site = other
    GROUP BY near.site
)
SELECT event_id_cnty, coalesce(point_role, 'noise') AS point_role, cluster_id
FROM window_events JOIN sites USING (x, y) LEFT JOIN roles USING (site)
