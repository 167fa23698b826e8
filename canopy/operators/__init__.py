"""DataFrame -> DataFrame building blocks of the inventory analytics."""
