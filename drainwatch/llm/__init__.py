"""Preparation of language-model training text: filtering, de-duplication, scoring, counting and packing of documents."""
