"""Storage layer: catalog tables for persistent data and a shared directory for intermediate results."""
