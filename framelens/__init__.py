"""Profile and predict rare outcomes in match telemetry with Apache Spark.

The package is layered; each layer depends only on those listed above it.

- ``functions``: column expression helpers.
- ``operators``: domain-agnostic DataFrame operators.
- ``sources``: readers and writers.
- ``models``: fitting, scoring, explaining and saving classifiers.
- ``plans`` and ``streaming``: the batch and streaming jobs of the goal study.
- ``queries``: named queries over a directory of tables.
- ``llm``: optional; prepares text corpora for training language models.
"""

__version__ = "0.1.0"
