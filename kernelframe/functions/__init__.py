"""Column expressions, kernels and conversions between DataFrames and NumPy batches."""
