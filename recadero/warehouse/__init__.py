"""Pure transformations that build the star schema's dimension and fact tables from source data."""
