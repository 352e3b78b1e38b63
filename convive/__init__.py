"""convive: group and individual restaurant recommendation as Spark jobs.

The package turns raw review deliveries into typed, de-duplicated and
trust-scored interactions, derives a social graph and implicit dining groups
from them, trains user and business vectors with a per-user influence weight,
and answers batches of user or group recommendation requests with filters.
Every step is a DataFrame-to-DataFrame job whose heavy work runs on Spark
executors.

Sub-packages:

* ``sources``   - table schemas, validated readers and writers
* ``functions`` - column expressions (dot product, distance, hashing uniforms)
* ``operators`` - reusable distributed building blocks (dense indexing,
                  weighted sampling, blocked scoring, influence pooling)
* ``plans``     - the jobs themselves (staging, quality, graphs, training,
                  serving, evaluation)
* ``streaming`` - the same jobs kept current from a delivery stream
"""

__all__ = ["session"]
