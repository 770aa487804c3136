"""Operations of a training-data pipeline: language identification, near-duplicate
joins, secret and licence scans, source mixing, byte-pair encoding, chat formatting,
quality scoring and vector search."""
