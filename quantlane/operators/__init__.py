"""DataFrame operators: series windows, pairs, performance, aggregates, sampling, text,
linkage, diagnostics, forecasting, cointegration and learning."""
