"""Reading source tables and writing and publishing the raw and curated layers."""
