"""``pyspark.ml`` stages that operate on named columns, and training routines built on them."""
