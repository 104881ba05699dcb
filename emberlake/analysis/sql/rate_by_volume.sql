SELECT region_name, replace(region_name, ' Oblast', '') AS short_label, events,
       log10(nullif(events, 0)) AS log10_events,
       n_both / n_days AS corroboration_rate, row_number() OVER (ORDER BY events DESC, region_name) AS sort_position
FROM region_totals
