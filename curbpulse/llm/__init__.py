"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

This subpackage uses the library's shared helpers, and nothing else in the library depends on it.
"""
