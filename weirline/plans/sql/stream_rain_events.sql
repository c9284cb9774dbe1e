SELECT * FROM rain_events
