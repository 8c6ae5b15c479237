"""Operators that prepare text corpora for training language models: filtering, de-duplication,
decontamination, scoring, tokenisation and archiving, each as a Spark job over a table of documents."""
