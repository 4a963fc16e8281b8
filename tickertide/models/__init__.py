"""The sentiment classifier: TF-IDF features and logistic regression."""
