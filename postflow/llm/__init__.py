"""Operators that turn a large corpus into training data. See this package's README.md for a list."""
