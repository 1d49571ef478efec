"""tabloom: supervised-learning data work on Spark.

Profiling against a target, cleaning and imputation, roll-ups of child tables
into one row per entity, encoders and scalers, statistics across wide sparse
rows, shifted-sequence matching, clustering, model validation, blending and
batch scoring, all expressed with the DataFrame API and ``pyspark.ml``.

Sub-packages:

- ``sources``   declared schemas, readers, stored stages and writers
- ``functions`` Column expressions (scalars and statistics across a row)
- ``operators`` table operators (aggregates, quantiles, encoders, metrics, ...)
- ``plans``     the credit, churn and value jobs built from the operators
- ``streaming`` incremental versions of roll-ups over file streams
"""

__version__ = "0.1.0"
