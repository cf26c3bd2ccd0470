"""Operators for preparing language-model training text: scoring, deduplication,
decontamination, extraction, redaction and packing.  Nothing else in the library
imports this package."""
