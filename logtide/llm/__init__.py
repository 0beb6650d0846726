"""Preparation of language-model training text: filters, near-duplicate
joins, decontamination, mixing and sharding of document tables.

Nothing else in the library imports this package.
"""
