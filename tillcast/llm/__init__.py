"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface (DataFrames in, DataFrames
out) and a job of ``(spark, source_dir)`` that applies it to a whole table.  All
operators share these rules unless their docstring says otherwise:

* null and empty texts have no words and keep their row in the result;
* only the id and text columns that are named in the call are read, so extra
  columns of any name are harmless;
* an empty input gives an empty result with the same columns.
"""
