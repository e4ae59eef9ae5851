"""DataFrame operators.  Each takes and returns DataFrames; ``tx`` is the ledger."""
