"""DataFrame → DataFrame operators: cleaning, reports, series, features, evaluation and model jobs."""
