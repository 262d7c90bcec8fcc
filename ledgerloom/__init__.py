"""Batch e-commerce warehouse on PySpark.

Raw operational feeds, click-streams, catalog snapshots and exchange rates are
loaded into bronze tables, refined into history-keeping dimensions and
deduplicated facts (silver), aggregated into daily marts (gold), and read by
reports and data-quality checks. Every step is a DataFrame -> DataFrame
function built from Spark's own operators, so Catalyst plans and optimises the
whole pipeline.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
