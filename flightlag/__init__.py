"""Flight punctuality on Spark: clean reports, explore them, train a delay model and serve it."""

__version__ = "0.1.0"
