"""Customer segmentation for card issuers on Apache Spark."""

__version__ = "0.1.0"
