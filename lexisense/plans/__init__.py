"""Jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns
a DataFrame; ``*_SQL`` constants state exact results in DuckDB SQL."""
