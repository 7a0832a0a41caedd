"""Generic DataFrame operators the store's jobs are built from."""
