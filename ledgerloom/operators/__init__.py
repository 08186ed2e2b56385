"""DataFrame-to-DataFrame operators: validation, cleaning, keys, the star
schema, data-quality checks and reports."""
