"""genrecast: lyrics-to-genre classification as Spark jobs.

The package reads a raw, labelled song file, cleans and deduplicates it, splits it
repeatably into train and test, profiles the classes, builds hashed TF-IDF features,
trains logistic regression, naive Bayes, random forest and one-vs-rest
gradient-boosted trees, combines three of them by majority vote, measures weighted
F1, and scores new lyrics in batch or on a stream.

Layout:
  sources/    table schemas, readers, delimited-text round trip, model storage
  functions/  column expressions (text rules, split hash, vote, vector parts)
  operators/  DataFrame transformations, one concern per module
  plans/      end-to-end jobs and one function per named query, (spark, data_dir)
  streaming/  Structured Streaming scoring with a rejects sink
"""

__version__ = "0.1.0"
