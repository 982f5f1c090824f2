"""Spark jobs that train and evaluate price and price-tier models from raw property sales."""
