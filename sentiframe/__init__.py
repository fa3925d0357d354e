"""Two-class text labelling (sentiment, toxicity, quality) on Spark.

Reviews or other documents become stemmed one- to four-word terms, a
vocabulary of the most frequent terms is fitted with IDF weights, a
multinomial Naive Bayes model is trained over IDF-weighted term presence,
tables and streams are scored with class probabilities, and predictions are
evaluated with the areas under the precision-recall and ROC curves.  Every
step is a DataFrame or Structured Streaming job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
