"""Jobs: each function takes (spark, data_folder) and returns a DataFrame."""
