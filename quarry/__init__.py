"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

Families of work:

* mergeable price moments over dirty CSV-like listings (``plans.listings``),
* tag and popularity rankings over a multi-valued tag column (``plans.artists``),
* TF-IDF document-term weights over free text (``plans.reviews``),
* least squares with contiguous k-fold validation (``plans.admissions``),
* gradient-descent linear models as ``pyspark.ml`` stages (``plans.samples``),
* random-hyperplane hashing and cosine similarity search (``plans.vectors``).

Every job takes a ``SparkSession`` and paths, and returns a ``DataFrame``.
"""

__version__ = "0.1.0"
