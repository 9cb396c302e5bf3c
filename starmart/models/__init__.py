"""Clustering, forecasting and scoring models built on historical service data."""
