"""Models trained on trip data: tariffs, durations, disputes, forecasts, segments and outliers."""
