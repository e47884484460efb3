"""Writers: file datasets, CSV reports and keyed Parquet tables."""
