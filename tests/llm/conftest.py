"""Hypothesis settings for the corpus tests."""

from hypothesis import settings

settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")
