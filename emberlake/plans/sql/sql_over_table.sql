SELECT *, row_number() OVER (ORDER BY n DESC, event_type) AS sort_position
FROM (SELECT event_type, count(*) AS n, sum(deaths)::BIGINT AS deaths FROM typed_events GROUP BY ALL)
