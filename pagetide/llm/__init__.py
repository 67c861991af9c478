"""Corpus preprocessing for LLM training: filtering, deduplication, PII redaction and sequence packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
