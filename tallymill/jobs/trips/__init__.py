"""Jobs on daily regional trip reports: weekday totals, rollups, time series and forecasts."""
