"""Query plans: each function reads the raw tables under a folder and returns a lazy DataFrame."""
