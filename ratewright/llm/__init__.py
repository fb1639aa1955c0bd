"""Operators that turn a web crawl into LLM training data. See this package's README.md."""
