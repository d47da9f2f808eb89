"""DataFrame operators: cleaning, sampling, reports, quality, features, models, evaluation."""
