"""SQL expressions shared by the operators: strict JSON, date and time arithmetic, and geospatial functions."""
