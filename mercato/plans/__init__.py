"""The reports and models, as functions from DataFrames to DataFrames."""
