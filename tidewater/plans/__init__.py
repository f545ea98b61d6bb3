"""The jobs and reports, each over DataFrames or a folder of input tables."""
