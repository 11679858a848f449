"""End-to-end jobs: each reads the tables under a root folder and returns
the result DataFrame. ``root`` holds one ``{name}.parquet`` per table."""
