"""Reading tables, versions and raw feeds; writing partitioned tables and versions."""
