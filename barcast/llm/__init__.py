"""Jobs that prepare text corpora for language-model training: scoring, deduplication,
decontamination, extraction, formatting and tokenising of documents."""
