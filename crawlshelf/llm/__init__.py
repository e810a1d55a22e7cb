"""Build LLM training data from a crawl: extraction, filtering, deduplication, mixing and search.

Each module provides one DataFrame operator; `jobs` applies them to the tables in a directory. All operators process
texts without truncation and return an empty result for empty input. Temporary columns never collide with input columns.
"""
