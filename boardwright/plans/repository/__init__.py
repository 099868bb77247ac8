"""Read and validate the report folders under version control."""
