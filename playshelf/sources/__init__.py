"""Read input tables, write output tables, and manage scratch space in shared storage."""
