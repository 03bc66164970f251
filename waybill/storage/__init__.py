"""Storage with idempotent writes, so an interrupted job can be safely rerun."""
