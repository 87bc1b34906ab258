"""Models fitted on the shop tables: segments, adjusted scores, classifiers and trends."""
