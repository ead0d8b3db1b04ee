"""Analyses over cleaned tables: prices, fundamentals, valuation, data quality and sketches."""
