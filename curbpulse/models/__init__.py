"""Feature engineering, models and model monitoring. Training uses Spark ML wherever it provides the algorithm."""
