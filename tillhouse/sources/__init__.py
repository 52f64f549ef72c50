"""Data access and storage: schemas, the bronze layer, gold tables and landing file loaders."""
