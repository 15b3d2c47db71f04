"""Jobs that read one layer and write the next: raw CSV, curated Parquet, serving database."""
