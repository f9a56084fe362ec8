"""ML models trained on the latest feed records. Each is fitted with Spark and uses no data past its cutoff."""
