"""Writers for versioned datasets, the processed-file ledger and document exports."""
