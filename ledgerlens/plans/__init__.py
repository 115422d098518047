"""Reports as functions from raw export DataFrames (or the typed tables built from them) to a lazy
result DataFrame, one module per subject, plus batch merges and the saved layouts."""
