"""Model fitting and scoring on ``pyspark.ml``: classifiers, clustering,
matrix factorisation and text models."""
