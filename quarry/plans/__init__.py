"""The catalogue, songs, products and cars jobs, each a function of (spark, data_dir)."""
