"""Operations of a training-data pipeline: search, sharding, deduplication, tokenizing, mixing and web text."""
