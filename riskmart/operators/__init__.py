"""DataFrame -> DataFrame building blocks shared by the reporting queries."""
