"""domus: a Spark-native engine for cleaning, loading and reporting scraped real-estate listings.

Crawlers deliver listings as JSON Lines files and a partner delivers typed rows. domus parses and
validates them, sets rejected records aside with a reason, derives prices and price per square
metre, keeps the first record of each listing, filters what is published, and reports statistics
by dwelling type and municipality. Every step is a DataFrame job that Spark plans and distributes.
"""

from domus.schema import Criteria, DEFAULT_CRITERIA

__all__ = ["Criteria", "DEFAULT_CRITERIA"]
