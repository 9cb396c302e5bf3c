"""Jobs that update part of an existing warehouse while preserving its surrogate keys."""
