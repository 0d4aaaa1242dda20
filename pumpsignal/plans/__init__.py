"""The jobs: each turns input DataFrames into one table of the pipeline."""
