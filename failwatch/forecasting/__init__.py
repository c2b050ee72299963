"""Daily time series of settlement fails and seasonal forecasting for any number of series in parallel."""
