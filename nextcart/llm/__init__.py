"""Operators that turn raw text into training data: cleaning, joining, mixing, packing.

Every operator takes DataFrames and returns DataFrames; the jobs in ``jobs`` apply them
to the tables of a data folder.
"""
