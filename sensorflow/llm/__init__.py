"""Preparing text corpora and embeddings for model training.

Each module holds one operation as functions on DataFrames, and a job that
runs it over the tables under a base folder.
"""
