"""DataFrame transformations that define the warehouse's silver tables and gold star schema."""
