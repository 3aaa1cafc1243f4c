"""ratewise: daily exchange-rate loading, modelling and checks as Spark jobs.

The package turns landed rates-API answers into a raw observation table,
upserts staged batches into it, derives a staging view, a daily fact table
and a feature mart (changes, returns, moving averages, rolling volatility),
and reports data-quality checks and dashboard data sets.  Every step is a
DataFrame-to-DataFrame function, so steps compose with ``DataFrame.transform``
and run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
