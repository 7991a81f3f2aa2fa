"""reelroute: film-score cleaning and analysis, flight-fare concentration and data-quality audits on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers, writers, response
decoding), ``operators`` (cleaning, summaries, quantiles, concentration, quality checks),
``plans`` (the pipelines and their cross-check SQL) and ``streaming`` (continuous jobs).
"""

__version__ = "0.1.0"
