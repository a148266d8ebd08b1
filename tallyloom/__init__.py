"""PySpark jobs for text corpora, temperature readings and friend graphs."""

__version__ = "0.1.0"
