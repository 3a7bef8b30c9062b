"""DataFrame operators: schema alignment, data-quality rules, dedup, layout and sketches."""
