"""The analyses, one module per data domain.

Each analysis is a pure function of input DataFrames. Next to it, a ``*_from`` function
takes ``(spark, tables)`` -- a folder of Parquet tables -- and reads what the analysis needs
with declared schemas. Jobs that write files take input and output locations.
"""
