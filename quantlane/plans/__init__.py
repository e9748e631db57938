"""End-to-end jobs. Each job is a function of (spark, data_dir) returning a DataFrame; it reads
the declared tables from data_dir and composes the operators."""
