"""Operators and jobs that turn crawled pages and texts into language-model training data."""
