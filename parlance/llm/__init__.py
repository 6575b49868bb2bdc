"""Preparing text for language-model training: archives, extraction, filtering,
deduplication, mixing and tokenisation, each as Spark jobs over whole tables."""
