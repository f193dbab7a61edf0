"""Table operators: validation, latest-per-key, ordered histories, marts,
identity components and data-quality summaries."""
