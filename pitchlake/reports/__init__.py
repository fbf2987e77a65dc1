"""Football reports built from staged DataFrames; `jobs` runs them on an input directory."""
