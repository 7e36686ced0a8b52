"""fraudscope: card-payment fraud analytics on Spark.

The package turns a raw transaction feed into validated tables, per-customer
timelines, behavioural features, exploratory risk reports, a trained model
ensemble, batch and streaming scores, and model-quality monitoring.  Every job
is a Spark DataFrame plan; thresholds and settings are parameters.

Subpackages:
    sources    reading and writing the feed, requests, scores and side tables
    functions  column expressions (calendar, bins, score blending, bands)
    operators  reusable DataFrame operators (timelines, windows, percentiles,
               histograms, densities, score curves, samples)
    plans      the jobs themselves, one function per report or table
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
