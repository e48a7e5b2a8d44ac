"""verdant: Spark-native analytics for greenhouse and farm sensor telemetry.

Readings arrive as JSON messages on a topic (or as device archive files). The
library decodes and cleans them, enriches them with the site registry and soil
health rules, computes sliding, tumbling and gap-based session windows, scores
outliers, and publishes KPIs and a star schema to files, topics and SQL tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and streaming DataFrames and
Catalyst plans the physical work.
"""

__version__ = "0.1.0"
