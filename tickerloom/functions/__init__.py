"""Column expressions, plus one per-page helper for logic that Spark built-ins cannot express."""
