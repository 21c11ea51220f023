"""Preparation of text for training language models: filters, deduplication, tokenisation, packing and search.

Every operator takes and returns DataFrames; `jobs` has one ready-made job per operator, each a function of the
session and the folder that holds the tables.
"""
