"""Fitted models.

Cross-currency models are trained with Spark aggregations or MLlib. Per-currency models are fitted
inside Spark tasks on each currency's array of returns, vectorized across currencies with NumPy.
"""
