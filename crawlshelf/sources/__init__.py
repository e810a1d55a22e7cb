"""Reading input tables, publishing output tables, and managing scratch space on shared storage."""
