"""Clickstream and book-text analytics on Spark.

The package turns keyed message logs (product views, a product changelog,
shopper profiles, raw book texts and undecoded JSON records) into the
reports a shop runs on them: word counts, views per category, category
leaderboards, each product's busiest window, session-deduplicated views,
and the decoding, publishing and index-maintenance jobs around them.

Every job is a DataFrame plan, so the same operators run as batch jobs and
inside Structured Streaming micro-batches.
"""

__all__ = ["session", "schemas"]
