"""Core library logic, implemented as DataFrame-to-DataFrame transformations."""
