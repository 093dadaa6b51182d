"""DataFrame -> DataFrame building blocks of the replenishment plan."""
