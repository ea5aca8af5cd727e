"""End-to-end analyses.

Every analysis is a function from DataFrames to a DataFrame; the ``*_job``
functions read the landed tables below a root folder and call it.  A
module-level ``*_SQL`` constant beside an analysis states the same result in
plain SQL over the landed tables; the tests compare the two.
"""
