"""``pyspark.ml`` pipeline stages: gradient-descent linear regression and random-hyperplane hashing."""
