import os

# OpenBLAS's thread pool can deadlock after a fork, and the process forks to start Spark.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
