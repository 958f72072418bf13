"""Data quality rules, invariant checks, reconciliation, repairs and on-call reports."""
