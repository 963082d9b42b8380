"""End-to-end jobs that read source data and write output files and tables."""
