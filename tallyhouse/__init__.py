"""Feed engagement, movie rating and word count jobs for Apache Spark."""

__version__ = "0.1.0"
