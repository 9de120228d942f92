"""Per-entity numerical kernels (ADF, ARIMA, trees, boosting, TreeSHAP) run inside grouped Spark tasks."""
