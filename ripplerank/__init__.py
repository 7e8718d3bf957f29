"""ripplerank: recommendation-data jobs on Spark.

Behaviour logs become sliding-window features and click sequences,
exposures become labelled training samples, the click graph becomes
user and item embeddings, vector and collaborative-filtering recall
produce candidates, and a multi-task ranker scores them. Every job is a
function from DataFrames to a DataFrame (or a written table) built on
the public PySpark API, so Catalyst plans it and Spark distributes it.
"""

__version__ = "0.1.0"
