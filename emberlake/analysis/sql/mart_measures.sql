SELECT unnest(['n_events', 'fatalities', 'n_detections', 'total_frp']) AS measure
