"""Operators that prepare text for training language models.

Each module holds one operator with a general interface on DataFrames;
:mod:`orbitflow.llm.queries` applies them to a folder of tables.
"""
