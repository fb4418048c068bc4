"""Default dates and sizes. Every job that uses one also takes it as a parameter."""

REPORT_MONTH = "2018-08"
TREND_MONTHS = 6
RANKING_SIZE = 10

# Boundaries that split the change feed into batches by arrival time.
BATCH_BOUNDARIES = ("2018-09-15",)

# Models train on data before these dates and predict from these dates onward.
TRAINING_CUTOFF = "2018-05-01"
FORECAST_START = "2018-08-01"

# Personal data is erased for buyers whose last purchase was before this date.
ERASURE_CUTOFF = "2017-09-01"
