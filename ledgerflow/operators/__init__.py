"""Generic, table-agnostic operators: every key, sequence and clock is an
argument.  The payments jobs in :mod:`ledgerflow.plans` supply the names."""
