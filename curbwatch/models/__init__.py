"""Models trained on the event feed. Features are aggregated in Spark, and each model reports its own quality metrics."""
