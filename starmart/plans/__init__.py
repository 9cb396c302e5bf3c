"""Lazy plans that transform the operational tables into dimension and fact rows."""
