"""Ready-made batch jobs: each takes (spark, data_dir, **options) and returns a DataFrame."""
