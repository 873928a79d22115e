"""Customer, product, finance and engineering reporting on Spark, from replicated business data."""

__version__ = "0.1.0"
