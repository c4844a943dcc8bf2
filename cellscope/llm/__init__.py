"""Preparation of language-model training data on Spark DataFrames.

Every operator takes DataFrames and returns DataFrames; :mod:`cellscope.llm.queries`
applies them to a folder of tables.  Nothing outside this package imports it.
"""
