"""Models fitted on fleet data: growth forecasts, impact ratings and load seasonality."""
