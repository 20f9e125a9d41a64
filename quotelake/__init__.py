"""quotelake: ingestion and curation of market price bars and economic series on Spark."""

__version__ = "0.1.0"
