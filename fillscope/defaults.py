"""Default parameters for the cost analysis jobs."""

# Lookback window for a warehouse pull, and the allowed lateness for a streaming quote.
LOOKBACK_SECONDS = 30

# Maximum age of a quote at fill time, in whole seconds, for it to serve as the arrival price.
TOLERANCE_SECONDS = 3

# Post-trade horizon: whole seconds after an order ends at which the market price is sampled.
HORIZON_SECONDS = 10

# Scale factors for relative price differences. The ``*_bps`` columns hold percentages unless a job
# is given ``scale=BASIS_POINTS``.
PERCENT = 100
BASIS_POINTS = 10_000
