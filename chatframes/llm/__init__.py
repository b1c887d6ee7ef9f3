"""Preparation of large text corpora for language-model training.

Each module holds one job as a function from DataFrames to a DataFrame.
``jobs`` applies them to the tables of a corpus folder.
"""
