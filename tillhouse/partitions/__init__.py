"""Tables partitioned by month: loading, size monitoring and archival of old partitions."""
