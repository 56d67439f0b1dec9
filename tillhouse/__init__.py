"""A retail warehouse on PySpark: from dirty CSV feeds to an audited star schema."""

__version__ = "0.1.0"
