"""panelcast: PySpark jobs for daily panel data (date, entity, category, value).

The library cleans raw spreadsheet exports into a daily fact table, answers the
standard reports over it, builds time-series features and back-tests ARIMA and
tree forecasts for every entity in parallel.  Every operator is a function from
DataFrames to DataFrames; the jobs in :mod:`panelcast.plans` read tables from a
folder and wire the operators together.
"""

__version__ = "0.1.0"
