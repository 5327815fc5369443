"""Writers: per-ticker and combined CSV bar files, and the columnar feature store."""
