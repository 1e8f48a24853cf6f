"""Purchase models, trained for all candidates in shared passes over the data.

Every model family takes *examples* as input (see :mod:`tillwise.operators.datasets`). A fitted
model is a DataFrame, so it can be persisted, inspected and reused in another run. Every scorer
returns one row per example and candidate with the purchase probability ``p``.
"""
