"""Operators for preparing text corpora for language-model training.

Each module holds one operator, a function from DataFrames to a DataFrame; ``jobs`` applies them to
the tables of a folder. Every operator keeps one result per input row, treats a null text as stated
in its docstring, and reads only the columns it is told to, so other columns may have any name.
"""
