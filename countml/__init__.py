"""countml: multi-class classification on count features, built on Spark.

The library prepares count features (TF-IDF, Anscombe transform, z-scores, PCA),
trains and applies forests, kernel-approximating SVMs and feed-forward networks,
normalises and blends probability tables, and compares models by log loss.
Every step is a DataFrame job: the work is partitioned and shuffled by Spark,
and only fitted parameters or small aggregates ever reach the driver.
"""

__version__ = "0.1.0"
