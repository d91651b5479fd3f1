"""City weather analytics on Spark.

Classify places as urban or rural, match weather-station readings to nearby
places, and publish daily temperature statistics nationally, per province and
per city, together with the feed-quality, station, lookup and climate analyses
built on the same matched readings.

Everything is a lazy DataFrame function: callers own the SparkSession and the
paths, and Catalyst plans the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
