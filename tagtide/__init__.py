"""Word and hashtag trends in streams and tables of short posts, on Apache Spark."""

__version__ = "0.1.0"
