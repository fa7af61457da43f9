"""Column expressions: tokenizer, UTF-8 repair, key/value split, shard hash, codecs."""
