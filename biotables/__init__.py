"""Spark-native engine for plankton monitoring data.

Turns landed count workbooks (as cell rows), sample-id sheets, survey API pages
and a taxonomic register into tidy observations, cleaned and matched taxon
names, Darwin Core event / occurrence / measurement tables, quality reports and
abundance analyses.  Every operator is a function from DataFrames to a
DataFrame (or from Columns to a Column) and runs as ordinary Spark SQL.
"""

__version__ = "0.1.0"
