"""salescope: sales analytics over a retail star schema, on Spark.

Order lines (``fact_sales``) with customer and product dimensions answer
five families of questions: change over time, cumulative totals, rankings
and comparisons with the average, part-to-whole shares, and rule-based
segmentation. Around them sit the loaders and maintenance jobs that keep the
star current (catalog files, the landing feed, fact upserts, an incremental
rollup) and Structured Streaming jobs over the feed.

``salescope.jobs`` has one runnable job per query; ``salescope.plans`` the
analyses as DataFrame functions of a ``Star``; ``salescope.operators`` the
reusable transforms; ``salescope.functions`` exact arithmetic, calendar
helpers and labelling rules; ``salescope.sources`` the table readers and
parsers; ``salescope.streaming`` the feed streams.
"""

__version__ = "0.1.0"
