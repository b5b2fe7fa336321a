"""Models that impute missing catalogue data. Parameters are tables, fitted with aggregations and applied with joins."""
