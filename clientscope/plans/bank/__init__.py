"""Bank case: account summary, credit classifiers and prospect segments."""
