"""The jobs: each takes DataFrames (or a data folder) and returns DataFrames."""
