"""Jobs for data quality checks, data cleaning and result validation."""
