"""Binary classifiers trained on Spark, stored as plain values and applied as column expressions.

Training and scoring data have one double column per feature, imputed but not scaled. Training data
also has a ``label`` column of 0 or 1.
"""
