"""DataFrame transformations: deduplicate, align, fill, split and summarise."""
