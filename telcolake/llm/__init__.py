"""Jobs that prepare text for training language models: deduplication, language and
quality labels, text extraction, tokenizing, scoring, decontamination and sharding."""
