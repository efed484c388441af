"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a function from DataFrames to a DataFrame.
``queries`` applies them to a folder of ``<table>.parquet`` datasets.
"""
