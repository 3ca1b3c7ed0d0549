"""Models built from historical data: speed and duration prediction, route and stop inference, outlier detection."""
