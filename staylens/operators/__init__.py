"""DataFrame -> DataFrame operators for each report family.

Operators take the tables as DataFrames and return lazy DataFrames; they never
collect rows and never print.  Reading the tables from storage is done by
``staylens.plans``; writing results is left to the caller.
"""
