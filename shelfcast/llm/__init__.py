"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

Nothing else in the library imports this package.
"""
