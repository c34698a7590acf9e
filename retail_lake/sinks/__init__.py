"""Table writes: create a dt-partitioned table, replace only the partitions
present in a batch, append by name, and count rows as they are written."""
