"""setlist: a music catalog built and analysed from saved crawl responses, as Spark jobs."""

__version__ = "0.1.0"
