"""DataFrame -> DataFrame operators: parse, clean, filter, dedupe, quality checks."""
