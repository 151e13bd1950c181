"""Operators for preparing text and vectors as training data, each on Spark DataFrames.

Every operator takes and returns DataFrames; the ``*_job`` functions at the end of each
module read a folder of tables and return the operator's result over a whole table.
"""
