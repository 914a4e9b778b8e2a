"""End-to-end pipelines that combine operators to turn input files or tables into saved results and reports."""
