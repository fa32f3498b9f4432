"""Generic DataFrame operators: deduplication, skew-safe ordered scans, type-2 history,
reshaping and set operations, data-quality checks and nearest-neighbour search."""
