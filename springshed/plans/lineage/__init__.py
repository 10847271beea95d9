"""The column lineage catalog, which maps legacy columns to hosted and derived columns."""
