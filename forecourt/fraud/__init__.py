"""Bank-card fraud detection: profiling, risk rules, classifiers, evaluation and scoring."""
