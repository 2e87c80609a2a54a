"""DataFrame transforms and fitted statistics, parameterized by column name so they work with any schema."""
