"""Operators for preparing LLM training data. The rest of the library does not depend on them."""
